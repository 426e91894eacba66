"""Repairing the structure of conversations with the fewest edits.

A sound conversation is empty, or has one system turn at most, at its start,
and then user and assistant turns in pairs. Damaged ones are repaired by
keeping, deleting, re-labelling and inserting turns. Iterative-deepening A*
finds the cheapest edits: it searches depth first, in the order of the edits'
initials, under a cost bound that rises until a path fits. A table remembers,
for each state that failed, the least cost that it still needs.

Only one letter for each turn takes part in the search. The texts stay in the
table, so a conversation of any length is repaired in little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.frames import stored

# Each state and the role that may follow: a system turn is allowed at the very start only.
START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_NEXT = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
_ROLES = {"u": "user", "a": "assistant"}
_SOUND = (START, ASSISTANT)

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
_STRETCH = 64
_TURN = "array<struct<turn_place: int, position: int, edit: string, role: string>>"


@lru_cache(maxsize=None)
def _edits(turn: str, state: int) -> tuple[tuple[str, int, int, int], ...]:
    """``(initial, cost, turns used, next state)`` of the possible edits, in ASCII order.

    ``turn`` is a role initial: upper case for a truncated turn, "x" for an
    unknown role, "-" for a turn that must go, and empty behind the last one.
    """
    role, cut = turn.lower(), TRUNCATED if turn.isupper() else 0
    needed = _AFTER[_NEXT[state]]
    edits = [("D", DELETE, 1, state)] if turn else []
    edits.append(("I", INSERT, 0, needed))
    if role == _NEXT[state] or (role == "s" and state == START):
        edits.append(("K", cut, 1, _AFTER[role]))
    if role not in ("", "-"):
        edits.append(("R", REROLE + cut, 1, needed))
    return tuple(edits)


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; of several, those that come first in ASCII order.

    ``least`` holds for each state a cost that the rest needs at least. It
    starts with what the remaining turns cost whatever their order, and rises
    as searches fail. Searching the end of a long conversation first, stretch
    by stretch, makes the bounds nearly exact before the whole is searched.
    """
    n = len(turns)
    forced = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        kept = (turns[i].isupper() and TRUNCATED) + (turns[i].lower() not in _AFTER and REROLE)
        forced[i] = forced[i + 1] + (DELETE if turns[i] == "-" else kept)
    least = [[cost] * 4 for cost in forced]
    least[n][USER], least[n][SYSTEM] = INSERT, 2 * INSERT

    def search(i: int, state: int, budget: int) -> str | None:
        """Initials of the first path from here within the budget."""
        # One entry for each step of the path: place, state, budget, edits left to try, least cost seen, initial.
        path = [(i, state, budget, iter(_edits(turns[i:i + 1], state)), [1 << 60], "")]
        while path:
            i, state, budget, edits, needs, _ = path[-1]
            if i == n and state in _SOUND:
                return "".join(step[5] for step in path)
            for name, cost, used, after in edits:
                rest = cost + least[i + used][after]
                if rest <= budget:
                    i += used
                    path.append((i, after, budget - cost, iter(_edits(turns[i:i + 1], after)), [1 << 60], name))
                    break
                needs[0] = min(needs[0], rest)
            else:
                least[i][state] = max(least[i][state], needs[0])
                path.pop()
                if path:
                    cost = path[-1][2] - budget
                    path[-1][4][0] = min(path[-1][4][0], cost + least[i][state])
        return None

    for i in [*range(n - _STRETCH, 0, -_STRETCH), 0]:
        for state in range(4) if i else (START,):
            found = None
            while found is None:
                bound = least[i][state]
                found = search(i, state, bound)
    return bound, found


def classified_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, place, fault, illegal)`` for all turns, null roles and texts as empty ones.

    ``place`` counts a conversation's turns from 0, in the order of ``turn``
    (null first), role and text. ``fault`` is the first that applies: blank (no
    visible character), duplicate (role and text seen earlier) or truncated (no
    closing mark at the end). ``illegal`` tells whether the role may not follow
    the one before it. Null ids form one conversation.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initials = F.concat(F.substring(F.lag("role").over(order), 1, 1), F.substring("role", 1, 1))
    placed = rows.select("*", (F.row_number().over(order) - 1).alias("place"),
                         F.coalesce(~initials.isin("su", "ua", "au"), F.lit(False)).alias("illegal"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(earlier, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return placed.withColumn("fault", fault)


def _applied(turns: str, audit: str) -> Iterator[dict]:
    """The turns that the edits leave: their place among the old ones (null if new), and their role if it is new."""
    state, place, position = START, 0, 0
    for edit in audit:
        if edit != "D":
            after = turns[place].lower() if edit == "K" else _NEXT[state]
            yield {"turn_place": None if edit == "I" else place, "position": position, "edit": edit,
                   "role": None if edit == "K" else _ROLES[after]}
            state, position = _AFTER[after], position + 1
        place += edit != "I"


def _repairs():
    """Cost, audit and remaining turns of conversations that are given as letters."""
    @F.arrow_udf(f"struct<cost: long, audit: string, turns: {_TURN}>")
    def repairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        turn = pa.struct([("turn_place", pa.int32()), ("position", pa.int32()), ("edit", pa.string()), ("role", pa.string())])
        for conversations in batches:
            out = []
            for turns in conversations.to_pylist():
                cost, audit = cheapest_edits(turns)
                out.append({"cost": cost, "audit": audit, "turns": list(_applied(turns, audit))})
            yield pa.array(out, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(turn))]))
    return repairs


def conversation_repairs(classified: DataFrame) -> DataFrame:
    """Per conversation: conv_id, cost, the edits' initials as ``audit``, and the turns that these leave."""
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known))
    # One letter for each turn, as many as the audit itself has.
    letters = F.array_sort(F.collect_list(F.struct("place", F.coalesce(letter, known).alias("letter"))))
    coded = classified.groupBy("conv_id").agg(F.array_join(letters["letter"], "").alias("letters"))
    return coded.select("conv_id", _repairs()("letters").alias("repair")).select("conv_id", "repair.*")


def repaired_turns(classified: DataFrame, repairs: DataFrame) -> DataFrame:
    """``(conv_id, position, edit, role, text)``: the turns of the repaired conversations; new ones have no text."""
    left = repairs.select(F.col("conv_id").alias("id"), F.explode("turns").alias("new")).select("id", "new.*")
    old = classified.select("conv_id", "place", F.col("role").alias("old_role"), "text")
    same = F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("turn_place") == F.col("place"))
    return left.join(old, same, "left").select(F.col("id").alias("conv_id"), "position", "edit",
                                               F.coalesce("role", "old_role").alias("role"),
                                               F.coalesce("text", F.lit("")).alias("text"))


def text_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, digest)``: SHA-256 of each conversation's ``role:text`` lines, hashed one by one in order."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, None
        for batch in batches:
            ids, digests = [], []
            for conversation, line in zip(batch["conv_id"].to_pylist(), batch["line"]):
                if done is None or conversation != current:
                    if done is not None:
                        ids.append(current)
                        digests.append(done.hexdigest())
                    current, done = conversation, hashlib.sha256()
                else:
                    done.update(b"\n")
                done.update(line.as_py().encode())
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array(ids, pa.int64()), "digest": pa.array(digests, pa.string())})
        if done is not None:
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([current], pa.int64()),
                                              "digest": pa.array([done.hexdigest()])})

    lines = turns.select(F.col("conv_id").cast("long"), "position", F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line")
            .mapInArrow(digest, "conv_id long, digest string"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``, also those without turns.

    ``gaps`` counts the missing numbers between the first and the last turn.
    ``blank``, ``duplicate``, ``truncated`` and ``illegal`` count turns (see
    :func:`classified_turns`). ``cost`` and ``audit`` are those of the cheapest
    repair, and ``repaired_sha256`` is the digest of its result.
    """
    classified = stored(classified_turns(turns), "classified-turns")
    repairs = stored(conversation_repairs(classified), "conversation-repairs")
    faults = [F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")]
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = classified.groupBy("conv_id").agg(gaps.alias("gaps"), *faults, F.count_if("illegal").alias("illegal"))
    digests = text_digests(repaired_turns(classified, repairs))

    def joined(left: DataFrame, right: DataFrame) -> DataFrame:
        named = right.withColumnRenamed("conv_id", "id")
        return left.join(named, left.conv_id.eqNullSafe(named.id), "left").drop("id")

    every = joined(joined(joined(conversations.select("conv_id").distinct(), counts), repairs), digests)
    whole = [F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c)
             for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return every.select("conv_id", *whole, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
