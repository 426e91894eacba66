"""Removing passages that an earlier document already has.

A passage counts as repeated when ``window`` words in a row also stand in a
document with a smaller id. Comparing all windows of a corpus would move many
times its size, so each window is first represented by its anchor, the word run
inside it with the smallest hash: equal windows have equal anchors, and
neighbouring windows mostly share one. Only windows whose anchor occurs in
several documents are then compared themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from quarry.llm.frames import free_name, stored
from quarry.llm.textarrays import NOT_SPACE, Words, ranges, run_hashes, word_slices


def _windows(part: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, text, hash and anchor of every window of a slice."""
    hashes = part.hashes()
    start = ranges(part.first[:-1], np.maximum(part.first[1:] - window + 1, part.first[:-1]))
    doc = np.searchsorted(part.first, start, "right") - 1
    if not len(start):
        return start, doc, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    # The anchor is one of ``choices`` runs, a power of two, so that doubling finds the smallest.
    choices = 1 << ((window + 3).bit_length() - 2)
    anchor, step = run_hashes(hashes, window - choices + 1), 1
    while step < choices:
        anchor = np.minimum(anchor[:-step], anchor[step:])
        step *= 2
    return start, doc, run_hashes(hashes, window)[start], anchor[start]


def _lists(sizes: list[np.ndarray], values: list[np.ndarray]) -> pa.Array:
    sizes = np.concatenate([np.zeros(1, np.int64), *sizes])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()),
                                    pa.array(np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64)))


def _anchors(window: int):
    @F.arrow_udf(ArrayType(LongType()))
    def anchors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, values = [], []
            for part in word_slices(texts, NOT_SPACE, lower=False):
                _, doc, _, anchor = _windows(part, window)
                new = np.ones(len(doc), bool)
                new[1:] = (doc[1:] != doc[:-1]) | (anchor[1:] != anchor[:-1])
                sizes.append(np.bincount(doc[new], minlength=len(part.first) - 1))
                values.append(anchor[new])
            yield _lists(sizes, values)
    return anchors


def _slices_with_marks(texts: pa.Array, marks: pa.Array) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """Each slice of texts with the marks of its texts: the text and value of every mark."""
    at = 0
    sizes = marks.value_lengths().fill_null(0).to_numpy()
    borders, values = np.concatenate([[0], np.cumsum(sizes)]), marks.flatten().to_numpy().view(np.uint64)
    for part in word_slices(texts, NOT_SPACE, lower=False):
        to = at + len(part.first) - 1
        yield part, np.repeat(np.arange(to - at), sizes[at:to]), values[borders[at]:borders[to]]
        at = to


def _marked(doc: np.ndarray, value: np.ndarray, mark_doc: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """Whether each (text, value) is among the marks."""
    salt = np.uint64(0xD1B54A32D192ED03)
    return np.isin(value + doc.astype(np.uint64) * salt, mark + mark_doc.astype(np.uint64) * salt)


def _anchored_windows(window: int):
    @F.arrow_udf(ArrayType(LongType()))
    def windows(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, anchors in batches:
            sizes, values = [], []
            for part, mark_doc, mark in _slices_with_marks(texts, anchors):
                _, doc, own, anchor = _windows(part, window)
                known = _marked(doc, anchor, mark_doc, mark)
                sizes.append(np.bincount(doc[known], minlength=len(part.first) - 1))
                values.append(own[known])
            yield _lists(sizes, values)
    return windows


def _cut(window: int):
    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, repeated in batches:
            n_words, n_removed, kept = [], [], []
            for part, mark_doc, mark in _slices_with_marks(texts, repeated):
                start, doc, own, _ = _windows(part, window)
                hit = start[_marked(doc, own, mark_doc, mark)]
                edge = np.bincount(hit, minlength=len(part.starts) + 1) - np.bincount(
                    hit + window, minlength=len(part.starts) + 1)[:len(part.starts) + 1]
                stays = np.cumsum(edge)[:len(part.starts)] == 0
                # A kept word brings one following byte, which becomes the space.
                size = np.where(stays, part.ends - part.starts + 1, 0)
                text = np.append(part.text, np.uint8(0x20))[ranges(part.starts, part.starts + size)]
                ends = np.concatenate([[0], np.cumsum(size)])
                text[ends[1:][stays] - 1] = 0x20
                text, at = text.tobytes(), ends[part.first].tolist()
                kept.extend(text[a:max(a, b - 1)].decode() for a, b in zip(at, at[1:]))
                n_words.append(np.diff(part.first))
                n_removed.append(n_words[-1] - np.diff(np.concatenate([[0], np.cumsum(stays)])[part.first]))
            none = np.zeros(0, np.int64)
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate([none, *n_words])), pa.array(np.concatenate([none, *n_removed])),
                 pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])
    return cut


def _shared(rows: DataFrame, value: str, later_only: bool) -> DataFrame:
    """``(id, values)``: the values of each id that other ids have too, or only those that a smaller id has."""
    same = Window.partitionBy(value)
    smallest, largest = F.min("id").over(same), F.max("id").over(same)
    rows = rows.withColumn("shared", F.col("id") > smallest if later_only else smallest < largest)
    return rows.where("shared").groupBy("id").agg(F.collect_set(value).alias("values"))


def cut_repeated_passages(docs: DataFrame, into: str, window: int = 13, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, n_removed and kept, the remaining words joined by one space.

    Words are runs of non-space characters, compared as they are. A word goes
    if it lies in a run of ``window`` words that also stands in a document with
    a smaller id; all runs are judged on the given texts. Null texts have no
    words. Documents without an id lose nothing and take nothing from others,
    and rows that repeat an id take nothing from each other.
    """
    named = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    anchors = _shared(named.select("id", F.explode(_anchors(window)("text")).alias("anchor")), "anchor", False)
    windows = (named.join(stored(anchors, "anchors"), "id")
               .select("id", F.explode(F.array_distinct(_anchored_windows(window)("text", "values"))).alias("run")))
    repeated = stored(_shared(windows, "run", True), "passages")
    name, marks = free_name(docs, "passage_id"), free_name(docs, "passages")
    joined = docs.join(repeated.toDF(name, marks), docs[id_col] == F.col(name), "left")
    return joined.withColumn(into, _cut(window)(F.col(text_col), F.col(marks))).select(*docs.columns, into)


def repeated_passage_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept_sha256, the SHA-256 of the text that is left."""
    found = cut_repeated_passages(docs.select("doc_id", "text"), "passages")
    return found.select("doc_id", "passages.n_words", "passages.n_removed",
                        F.sha2(F.col("passages.kept"), 256).alias("kept_sha256"))
