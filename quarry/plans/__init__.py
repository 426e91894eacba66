"""Whole jobs over the raw tables.

Each public function takes ``(spark, folder)`` (the folder holding the raw
Parquet tables) plus keyword parameters, runs the job, writes the tables the
job is responsible for into a fresh run folder under the session's shared
checkpoint folder, and returns the job's result as a DataFrame.
"""
