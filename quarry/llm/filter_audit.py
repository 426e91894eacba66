"""How text filters interact: what each of them removes, in every order in which they can be applied.

A document's failures form a mask of one bit for each filter. Documents of one
part with the same mask are counted as one cell, so a part has 32 cells however
many documents it holds. A walk over all subsets of the filters in Gray-code
order then toggles one filter at a time. Each cell counts its active filters
that the documents fail, and the documents of a cell leave or return as that
counter leaves or reaches zero. The survivors of every subset are kept; a step
of an order is the difference between two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.frames import stored

FILTERS = "ABCDE"
REPEATED = "E"
MEASURES = ("documents", "good", "toxic")
RESULTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_PARTS = 256


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text alone: too short, repetitive, shouting, and littered with symbols."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
            "D": text.rlike(r"[#$%&*|]")}


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, mask, documents, good, toxic)``: documents of each source by the filters that they fail.

    A repeated text fails filter E in all documents but those with the smallest
    id; a null id comes last. Only these first documents are looked up, so the
    copies of a frequent text never meet in one task.
    """
    failures = text_failures(F.col("text"))
    mask = sum(F.when(failed, 1 << FILTERS.index(name)).otherwise(0) for name, failed in failures.items())
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).alias("text"))
    judged = texts.select("doc_id", "part", F.sha2("text", 256).alias("digest"), mask.alias("mask"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    judged = stored(judged.join(marks, "doc_id", "left"), "judged-documents")
    place = F.rank().over(Window.partitionBy("digest").orderBy(F.col("doc_id").asc_nulls_last()))

    def counted(rows: DataFrame, sign: int, bits: int) -> DataFrame:
        return rows.groupBy("part", "mask").agg(
            (sign * F.count(F.lit(1))).alias("documents"), (sign * F.coalesce(F.sum("good"), F.lit(0))).alias("good"),
            (sign * F.coalesce(F.sum("toxic"), F.lit(0))).alias("toxic")).withColumn("mask", F.col("mask") + bits)

    repeated = 1 << FILTERS.index(REPEATED)
    first = judged.withColumn("place", place).where("place = 1")
    cells = counted(judged, 1, repeated).union(counted(first, -1, repeated)).union(counted(first, 1, 0))
    return cells.groupBy("part", "mask").agg(*[F.sum(m).alias(m) for m in MEASURES])


def subset_survivors(cells: np.ndarray) -> np.ndarray:
    """What survives each subset of the filters, for counts of shape (parts, masks, measures)."""
    masks = np.arange(cells.shape[1])
    failing = np.zeros(len(masks), np.int64)
    left = cells.sum(axis=1)
    states = np.zeros_like(cells)
    states[:, 0] = left
    active = 0
    for step in range(1, len(masks)):
        toggled = step & -step
        active ^= toggled
        touched = masks & toggled > 0
        if active & toggled:
            left = left - cells[:, touched & (failing == 0)].sum(axis=1)
            failing[touched] += 1
        else:
            failing[touched] -= 1
            left = left + cells[:, touched & (failing == 0)].sum(axis=1)
        states[:, active] = left
    return states


def order_steps(cells: np.ndarray, filters: str) -> dict[str, np.ndarray]:
    """The results of every step of every order of the filters, each of shape (parts, orders * filters)."""
    orders = list(permutations(range(len(filters))))
    toggled = np.array(orders).ravel()
    after = np.cumsum(1 << np.array(orders), axis=1).ravel()
    before = after - (1 << toggled)
    every = (1 << len(filters)) - 1
    states = subset_survivors(cells)
    lost = states[:, before] - states[:, after]
    fails = states[:, :1, 0] - states[:, 1 << toggled, 0]
    by_filter = np.stack([lost[:, toggled == f, 0].sum(axis=1) for f in range(len(filters))], axis=1)
    return {"kept": states[:, after, 0], "removed": lost[:, :, 0], "redundant": fails - lost[:, :, 0],
            "unique_fails": states[:, every - (1 << toggled), 0] - states[:, every:, 0],
            "good_lost": lost[:, :, 1], "toxic_lost": lost[:, :, 2], "shapley": by_filter[:, toggled]}


def filter_interactions(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row for each part, order of the filters and step; ``cells`` are those of :func:`failure_cells`.

    ``kept`` documents are left after the step and ``removed`` ones go in it.
    ``redundant`` ones fail its filter but were removed earlier, and
    ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` are
    the labelled ones among the removed. ``shapley`` sums what the step's filter
    removes over all orders. Without documents there are no rows.
    """
    names = ["".join(o) for o in permutations(filters)]
    steps = len(filters)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), _PARTS):
                batch = whole.slice(at, _PARTS)
                found = batch["cells"].flatten()
                part = np.repeat(np.arange(len(batch)), batch["cells"].value_lengths().to_numpy())
                counts = np.zeros((len(batch), 1 << steps, len(MEASURES)), np.int64)
                for k, measure in enumerate(MEASURES):
                    counts[part, found.field("mask").to_numpy(), k] = found.field(measure).to_numpy()
                columns = {"part": batch["part"].take(pa.array(np.repeat(np.arange(len(batch)), len(names) * steps))),
                           "filter_order": pa.array(np.tile(np.repeat(names, steps), len(batch)).tolist(), pa.string()),
                           "step": pa.array(np.tile(np.arange(1, steps + 1), len(batch) * len(names)), pa.int32())}
                results = order_steps(counts, filters)
                yield pa.RecordBatch.from_pydict(columns | {r: pa.array(results[r].ravel()) for r in RESULTS})

    # A part has one cell for each mask, 32 at most.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", *MEASURES)).alias("cells"))
    return parts.mapInArrow(walk, "part string, filter_order string, step int, " + ", ".join(
        f"{r} long" for r in RESULTS))


def filter_interaction_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interactions of all five filters within each source; null texts and sources count as empty ones."""
    return filter_interactions(failure_cells(docs, labels))
