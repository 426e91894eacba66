"""Structured Streaming jobs that keep tables current as rows arrive.

Both jobs keep their running state in Spark's checkpointed state store and
emit only the keys a micro-batch changed. The sink appends those changes, with
the batch id, to a change log; because each change carries the key's new
running maximum, replaying a batch after a failure can only repeat a change,
never alter the result, so the current table - the last change per key - is
exactly-once whatever the batch sizes and however often the job restarts.
"""
