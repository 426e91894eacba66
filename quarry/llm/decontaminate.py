"""Benchmark decontamination with suffix arrays of the training texts.

Each slice of training texts gets a suffix array over its words. Every suffix
of every benchmark item is looked up in it by binary search, which finds all
places where ``window`` words in a row agree; neighbouring places make up the
longest verbatim matches. The benchmark travels to the training texts, which
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import free_name
from quarry.llm.textarrays import ALPHANUMERIC, ranges, word_slices

MATCHES = "n_words long, matches array<struct<item_id: string, start: int, n_words: int>>"


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``words`` in the order of the next ``depth`` words at least (prefix doubling)."""
    order = np.argsort(words)
    key = words[order]
    span = 1
    while True:
        rank = np.empty(len(words), np.uint64)
        rank[order] = np.cumsum(np.concatenate([[True], key[1:] != key[:-1]]))
        if span >= depth or rank[order[-1]] == len(words):
            return order
        after = np.zeros(len(words), np.uint64)
        after[:-span] = rank[span:]
        pairs = rank << np.uint64(32) | after
        order = np.argsort(pairs)
        key = pairs[order]
        span *= 2


def find_runs(words: np.ndarray, order: np.ndarray, wanted: np.ndarray, lengths: np.ndarray,
              after: bool) -> np.ndarray:
    """Where in the suffix array each wanted word run would stand, before or ``after`` its equals."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order))
    while (low < high).any():
        middle = (low + high) // 2
        at = order[np.minimum(middle, len(order) - 1)]
        side = np.zeros(len(wanted), np.int8)
        for k in range(wanted.shape[1]):
            tied = np.flatnonzero((side == 0) & (k < lengths))
            if not len(tied):
                break
            here = words[np.minimum(at[tied] + k, len(words) - 1)]
            side[tied] = (here > wanted[tied, k]).astype(np.int8) - (here < wanted[tied, k])
        right = (side < 0) | (side == 0) & after
        searching = low < high
        low = np.where(searching & right, middle + 1, low)
        high = np.where(searching & ~right, middle, high)
    return low


class BenchmarkIndex:
    """The distinct word windows of a block of benchmark items, and the items that hold each."""

    def __init__(self, items: pa.Table, window: int):
        rows, lengths, owners, at = [], [], [], 0
        for part in word_slices(items["text"].combine_chunks(), ALPHANUMERIC):
            words = np.concatenate([part.hashes(), np.zeros(window, np.uint64)])
            sizes = np.diff(part.first)
            size = np.minimum(sizes, window)
            starts = ranges(part.first[:-1], np.where(sizes > 0, part.first[1:] - size + 1, part.first[:-1]))
            item = np.repeat(np.arange(len(sizes)), np.where(sizes > 0, sizes - size + 1, 0))
            grid = words[starts[:, None] + np.arange(window)]
            grid[np.arange(window) >= size[item][:, None]] = 0
            rows.append(grid)
            lengths.append(size[item])
            owners.append(item + at)
            at += len(sizes)
        none = np.zeros(0, np.int64)
        grid, which = np.unique(np.concatenate([np.zeros((0, window), np.uint64), *rows]), axis=0, return_inverse=True)
        self.ids = np.array(items["item_id"].to_pylist(), object)
        self.windows, self.lengths = grid, np.count_nonzero(grid, axis=1)
        pairs = np.unique(np.stack([which.ravel(), np.concatenate([none, *owners])]), axis=1)
        self.owners, self.first = pairs[1], np.searchsorted(pairs[0], np.arange(len(grid) + 1))
        self.item_lengths = np.zeros(len(self.ids), np.int64)
        self.item_lengths[self.owners] = self.lengths[pairs[0]]

    def search(self, words: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, start and end of every maximal stretch of ``words`` covered by windows of one item."""
        low = find_runs(words, order, self.windows, self.lengths, False)
        high = find_runs(words, order, self.windows, self.lengths, True)
        window = np.repeat(np.arange(len(low)), high - low)
        place = order[ranges(low, high)]
        item = self.owners[ranges(self.first[window], self.first[window + 1])]
        place = np.repeat(place, self.first[window + 1] - self.first[window])
        by = np.lexsort([place, item])
        item, place = item[by], place[by]
        end = place + self.item_lengths[item]
        opens = np.ones(len(item), bool)
        opens[1:] = (item[1:] != item[:-1]) | (place[1:] > end[:-1])
        return item[opens], place[opens], end[np.append(opens[1:], True)[:len(opens)]]


def _match_column(index, window: int):
    @F.arrow_udf(MATCHES)
    def matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = index.value
        for texts in batches:
            counts, sizes, found = [], [np.zeros(0, np.int64)], []
            for part in word_slices(texts, ALPHANUMERIC):
                n_docs, n = len(part.first) - 1, len(part.starts)
                # One separator after each text, so that no match runs over its end.
                first = part.first[:-1] + np.arange(n_docs)
                words = np.zeros(n + n_docs, np.uint64)
                words[np.arange(n) + part.documents()] = part.hashes()
                item, start, end = items.search(words, suffix_array(words, window))
                by = np.argsort(start, kind="stable")
                doc = np.searchsorted(first, start[by], "right") - 1
                counts.append(np.diff(part.first))
                sizes.append(np.bincount(doc, minlength=n_docs))
                found.append((item[by], start[by] - first[doc], (end - start)[by]))
            item, start, length = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3
            spans = pa.StructArray.from_arrays(
                [pa.array(items.ids[item], pa.string()), pa.array(start, pa.int32()), pa.array(length, pa.int32())],
                ["item_id", "start", "n_words"])
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)], ["n_words", "matches"])
    return matches


def verbatim_matches(docs: DataFrame, benchmark: DataFrame, into: str, window: int = 10, text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text",
                     block_bytes: int = 16 << 20) -> DataFrame:
    """``docs`` with a column ``into``: its word count and its verbatim matches with benchmark items.

    Words are runs of letters and digits, compared without regard to A-Z case.
    A match (item_id, start, n_words) is a maximal stretch of the text covered
    by runs of ``window`` words of that item; an item with fewer words matches
    as a whole. A null or empty text has no words and no matches; neither has
    an item without words. Repeated documents each get their matches; a null
    item id reads as "null".

    The benchmark is sent to the tasks in blocks of about ``block_bytes`` of
    text, one search pass for each, so its size needs no bound.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("null")).alias("item_id"),
                             F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    context = docs.sparkSession.sparkContext
    found: list[Column] = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k) if blocks > 1 else items
        index = BenchmarkIndex(block.toArrow(), window)
        found.append(_match_column(context.broadcast(index), window)(F.col(text_col)))
    if blocks == 1:
        return docs.withColumn(into, found[0])
    parts = [free_name(docs, f"{into}_{k}") for k in range(blocks)]
    wide = docs.select("*", *[c.alias(p) for c, p in zip(found, parts)])
    return wide.withColumn(into, F.struct(F.col(parts[0]).n_words.alias("n_words"),
                                          F.concat(*[F.col(p).matches for p in parts]).alias("matches"))).drop(*parts)


def matched_words(matches: Column) -> Column:
    """How many words lie in at least one of the matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m.start.cast("long").alias("start"), (m.start + m.n_words).cast("long").alias("end"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(spans, start, lambda done, s: F.struct(
        (done.n + F.greatest(s.end - F.greatest(s.start, done.end), F.lit(0))).alias("n"),
        F.greatest(s.end, done.end).alias("end")), lambda done: done.n)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                        **options) -> DataFrame:
    """The documents without a verbatim match of ``window`` words (or of a whole shorter item), columns unchanged."""
    name = free_name(docs, "contamination")
    found = verbatim_matches(docs, benchmark, name, window, text_col, **options)
    return found.where(F.size(F.col(name).matches) == 0).drop(name)


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: its words, those inside a benchmark match, and which items match.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (of the item ids
    sorted as strings and joined by commas) and contaminated.
    """
    found = verbatim_matches(docs.select("doc_id", "text"), benchmark, "found", window)
    items = F.array_sort(F.array_distinct(F.col("found").matches.item_id))
    hit = matched_words(F.col("found").matches)
    return found.select("doc_id", F.col("found").n_words.alias("n_words"), hit.alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
