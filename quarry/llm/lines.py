"""Removing repeated lines, exact and slightly changed ones, across all documents.

Similar lines share one of their rarest words: each line names one word more
than the allowed edits can change. Lines that name the same word meet in one
task, where their lengths and a sketch of their words rule out most pairs. Only
the few lines that are left are sent on with their words, for the edit distance
to confirm. Confirmed links join lines into groups, of which the first
occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, merge_labels
from quarry.llm.frames import free_name, stored
from quarry.llm.textarrays import ALPHANUMERIC, LOWER, find_words, mix, ranges, text_slices, word_slices

_ENTRY = np.dtype([("code", np.uint32), ("size", np.uint16), ("line", np.int64), ("sketch", np.uint64, 4)])
_LONGEST = np.iinfo(np.uint16).max
_FILTER_BITS = 1 << 24
_RANKS = 1 << 17
_HASH_BITS = 36
_CODE_BITS = 44
_SORTED_LINES = 1 << 64 - _CODE_BITS
_BUCKET_WORDS = 1_000_000
_BUCKET_LINES = 20_000
_CLUSTER_LINES = 1 << 15


def _line_borders(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.unique(np.concatenate([offsets, np.flatnonzero(text == 0x0A) + 1]))


def _split_lines(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word hashes of a slice; words, text, number and hash of each of its lines."""
    borders = _line_borders(text, offsets)
    words = find_words(LOWER[text], borders, ALPHANUMERIC)
    n, hashes = np.diff(words.first), words.hashes()
    # The position in the line enters the hash, so the order of words counts.
    order = np.arange(len(hashes)) - np.repeat(words.first[:-1], n)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + order.astype(np.uint64)))])
    line = mix(sums[words.first[1:]] - sums[words.first[:-1]] + n.astype(np.uint64))
    doc = np.searchsorted(offsets, borders[:-1], "right") - 1
    return hashes, n, doc, np.arange(len(doc)) - np.searchsorted(borders, offsets[doc]), line


def _rows(docs: np.ndarray, n_docs: int) -> np.ndarray:
    return np.bincount(docs, minlength=n_docs)


def _structs(sizes: list[np.ndarray], columns: dict[str, pa.Array]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                    pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def _line_marks():
    """For each line with words: its number, and a hash and the number of its words."""
    @F.arrow_udf("array<struct<number: int, line: bigint, size: bigint>>")
    def marks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, columns = [], [[np.zeros(0, np.int64)] * 3]
            for text, offsets in text_slices(texts):
                _, n, doc, number, line = _split_lines(text, offsets)
                full = n > 0
                sizes.append(_rows(doc[full], len(offsets) - 1))
                columns.append([number[full], line[full].view(np.int64), n[full]])
            number, line, size = (np.concatenate(c) for c in zip(*columns))
            yield _structs(sizes, {"number": pa.array(number, pa.int32()), "line": pa.array(line, pa.int64()),
                                   "size": pa.array(size, pa.int64())})
    return marks


def _word_ranks(docs: DataFrame, text_col: str) -> np.ndarray:
    """How common the words of each hash bucket are in all texts, from 0 to 255 on a logarithmic scale.

    The ranks only decide which words of a line are tried first. Any ranks find
    the same similar lines; good ones make fewer other lines meet.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_RANKS, np.int64)
        for batch in batches:
            for part in word_slices(batch["text"], ALPHANUMERIC):
                counts += np.bincount((part.hashes() & np.uint64(_RANKS - 1)).astype(np.int64), minlength=_RANKS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int64()), "n": pa.array(counts[used], pa.int64())})

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, n long")
    found = found.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(_RANKS)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return np.minimum(5 * np.log2(counts), 255).astype(np.uint64)


def _allowed(size: np.ndarray, similarity: float) -> np.ndarray:
    """The most edits between two lines of which the longer one has ``size`` words."""
    return np.floor((1 - similarity) * size + 1e-9).astype(np.int64)


def _sketches(hashes: np.ndarray, n: np.ndarray, parts: int = 4) -> np.ndarray:
    """A sketch of ``parts`` times 64 bits of each line: every word flips one bit, so an edit changes two at most."""
    bit, part = np.uint64(1) << (hashes >> np.uint64(32) & np.uint64(63)), hashes >> np.uint64(38) & np.uint64(parts - 1)
    flipped = [np.where(part == k, bit, np.uint64(0)) for k in range(parts)]
    return np.stack([np.bitwise_xor.reduceat(f, np.cumsum(n) - n) for f in flipped], axis=1)


def _rare_words(hashes: np.ndarray, n: np.ndarray, ranks: np.ndarray,
                similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the rarest words of each line, and how many each line has; ``n`` has no zeros.

    A code is a word's rank followed by bits of its hash, so codes are in the
    same order for all lines. If two lines shared none of their first words,
    the line whose first words come earlier would have lost them all, one more
    than it may. Lines so short that only equal ones are similar have none.
    """
    edits = _allowed(n, similarity)
    wanted = np.where((edits == 0) & (_allowed(n + 1, similarity) == 0), 0, np.minimum(edits + 1, n))
    codes = ranks[(hashes & np.uint64(_RANKS - 1)).astype(np.int64)] << np.uint64(_HASH_BITS) | hashes >> np.uint64(64 - _HASH_BITS)
    ends = np.cumsum(n)
    found = [np.zeros(0, np.uint64)]
    # The number of the line stands before the code, and one sort serves all lines of a part.
    for at in range(0, len(n), _SORTED_LINES):
        sizes, first = n[at:at + _SORTED_LINES], ends[at] - n[at]
        line = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        keys = np.sort(line << np.uint64(_CODE_BITS) | codes[first:first + len(line)])
        starts = np.cumsum(sizes) - sizes
        found.append(keys[ranges(starts, starts + wanted[at:at + _SORTED_LINES])] & np.uint64((1 << _CODE_BITS) - 1))
    return np.concatenate(found), wanted


def near_pairs(block: np.ndarray, size: np.ndarray, sketch: np.ndarray,
               similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of lines of one block that their lengths and sketches allow to be similar.

    Lines are in the order of block and size. Each step compares every line
    with the one that stands one place further on than in the step before, as
    long as that is in the same block and not too long. Nothing but one step's
    pairs is held in memory.
    """
    left, step = np.arange(len(block)), 0
    while len(left):
        step += 1
        left = left[:np.searchsorted(left, len(block) - step)]
        right = left + step
        most = _allowed(size[right].astype(np.int64), similarity)
        near = (block[left] == block[right]) & (size[right].astype(np.int64) - size[left] <= most)
        left, right, most = left[near], right[near], most[near]
        similar = np.bitwise_count(sketch[left] ^ sketch[right]).sum(axis=1) <= 2 * most
        yield left[similar], right[similar]


def _overlapping(lines: np.ndarray) -> list[np.ndarray]:
    """``lines`` in parts of bounded size; every two of them stand together in one part at least."""
    tiles = np.array_split(lines, -(-2 * len(lines) // _CLUSTER_LINES))
    return [np.concatenate(pair) for pair in combinations(tiles, 2)] if len(lines) > _CLUSTER_LINES else [lines]


def _clusters(docs: DataFrame, text_col: str, n_words: int, similarity: float) -> DataFrame:
    """``(cluster, lines)``: lines that share a rare word, each of which may be similar to another one of them.

    Lines travel as packed arrays, in buckets whose number grows with the
    words. Lines that share several rare words form the same cluster several
    times; one is kept. Very large clusters are cut into overlapping parts that
    hold every pair of their lines.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_word_ranks(docs, text_col))
    buckets = 1 + n_words // _BUCKET_WORDS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, offsets in (part for batch in batches for part in text_slices(batch["text"])):
            hashes, n, _, _, line = _split_lines(text, offsets)
            once = np.zeros(len(n), bool)
            once[np.unique(line, return_index=True)[1]] = True
            once &= n > 0
            if not once.any():
                continue
            hashes, n, line = hashes[np.repeat(once, n)], n[once], line[once]
            codes, wanted = _rare_words(hashes, n, ranks.value, similarity)
            codes = mix(codes)
            entries = np.zeros(len(codes), _ENTRY)
            entries["code"] = codes >> np.uint64(32)
            entries["size"] = np.repeat(np.minimum(n, _LONGEST), wanted)
            entries["line"] = np.repeat(line.view(np.int64), wanted)
            entries["sketch"] = np.repeat(_sketches(hashes, n), wanted, axis=0)
            bucket = (codes & np.uint64(0xFFFFFFFF)).astype(np.int64) % buckets
            # Stable, so that the entries of a line stay side by side and compress well.
            order = np.argsort(bucket, kind="stable")
            names, starts = np.unique(bucket[order], return_index=True)
            parts = np.split(entries[order], starts[1:]) if len(names) else []
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(names, pa.int64()),
                                              "entries": pa.array([p.tobytes() for p in parts], pa.binary())})

    def gather(packs: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(packs["entries"].to_pylist()), _ENTRY)
        # The last bits of the line bring its repeats together; two lines that share them all are still told apart.
        place = entries["code"].astype(np.uint64) << np.uint64(32) | entries["size"].astype(np.uint64) << np.uint64(16)
        order = np.argsort(place | entries["line"].view(np.uint64) & np.uint64(0xFFFF))
        code, line = entries["code"][order], entries["line"][order]
        order = order[np.append(True, (code[1:] != code[:-1]) | (line[1:] != line[:-1]))]
        code, size, line, sketch = (entries[c][order] for c in ("code", "size", "line", "sketch"))
        label = np.arange(len(line))
        for a, b in near_pairs(code, size, sketch, similarity):
            merge_labels(label, a, b)
        order = np.argsort(label, kind="stable")
        order = order[np.bincount(label, minlength=len(label))[label[order]] > 1]
        starts = np.flatnonzero(np.diff(label[order], prepend=-1))
        lines, sizes = line[order], np.diff(np.append(starts, len(order)))
        if len(sizes) and sizes.max() > _CLUSTER_LINES:
            parts = [p for cluster in np.split(lines, starts[1:]) for p in _overlapping(cluster)]
            lines, sizes = np.concatenate(parts), np.array([len(p) for p in parts])
        ends = np.cumsum(sizes)
        sums = np.append(np.uint64(0), np.cumsum(mix(lines.view(np.uint64))))
        return pa.table({"cluster": pa.array((sums[ends] - sums[ends - sizes]).view(np.int64), pa.int64()),
                         "lines": pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(lines, pa.int64()))})

    packs = docs.select(F.col(text_col).alias("text")).mapInArrow(pack, "bucket long, entries binary")
    return packs.groupBy("bucket").applyInArrow(gather, "cluster long, lines array<long>").dropDuplicates(["cluster"])


def _line_texts(docs: DataFrame, text_col: str, wanted: DataFrame) -> DataFrame:
    """``(line, text)``: the texts of the lines in ``wanted``.

    A bitmap of fixed size lets most other lines go before the join. The more
    lines are wanted, the fewer it holds back; the result is the same.
    """
    bit = F.col("line").bitwiseAND(F.lit(_FILTER_BITS - 1))
    filled = (wanted.groupBy((bit / 32768).cast("int").alias("bucket"))
              .agg(F.bitmap_construct_agg(bit % 32768).alias("bits")).collect())
    bitmap = np.zeros(_FILTER_BITS // 8, np.uint8)
    for row in filled:
        bitmap[row.bucket * 4096:(row.bucket + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, offsets in text_slices(batch["text"]):
                _, n, _, _, line = _split_lines(text, offsets)
                borders = _line_borders(text, offsets)
                bit = (line & np.uint64(_FILTER_BITS - 1)).astype(np.int64)
                hit = np.flatnonzero((n > 0) & (shared.value[bit >> 3] >> (bit & 7) & 1 > 0))
                found = [text[a:b].tobytes() for a, b in zip(borders[hit].tolist(), borders[hit + 1].tolist())]
                yield pa.RecordBatch.from_pydict({"line": pa.array(line[hit].view(np.int64), pa.int64()),
                                                  "text": pa.array(found, pa.binary()).cast(pa.string())})

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(select, "line long, text string")
    return found.join(wanted, "line", "left_semi").dropDuplicates(["line"])


def within_edits(a: np.ndarray, b: np.ndarray, most: int) -> bool:
    """Whether ``most`` words to insert, delete or replace turn ``a`` into ``b``, both arrays of word hashes.

    What the lines begin and end with in common is left out. Every word that
    only one of them has takes an edit, which settles most cases. The rest is
    compared a column of the distance table at a time, as the bits of whole
    numbers (Myers' method).
    """
    for _ in range(2):
        shorter = min(len(a), len(b))
        differs = np.flatnonzero(a[:shorter] != b[:shorter])
        same = differs[0] if len(differs) else shorter
        a, b = a[same:][::-1], b[same:][::-1]
    if max(len(a), len(b)) <= most or not len(a) or not len(b):
        return max(len(a), len(b)) <= most
    a, b = a.tolist(), b.tolist()
    if len(set(a).difference(b)) > most or len(set(b).difference(a)) > most:
        return False
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every, last, edits = (1 << len(a)) - 1, 1 << len(a) - 1, len(a)
    more, less = every, 0
    for word in b:
        equal = places.get(word, 0)
        across = ((equal & more) + more ^ more) | equal
        up, down = (less | ~(across | more)) & every, more & across
        edits += bool(up & last) - bool(down & last)
        up, down = up << 1 | 1, down << 1
        more, less = (down | ~(equal | less | up)) & every, up & (equal | less) & every
    return edits <= most


def _links(clusters: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``(a, b)``: confirmed links that join all similar lines of each cluster.

    Clusters with the same smallest line meet in one task, because they mostly
    overlap: lines that one cluster has joined need no comparison in another.
    """
    buckets = 1 + (clusters.agg(F.sum(F.size("lines"))).first()[0] or 0) // _BUCKET_LINES
    bucket = F.pmod(F.xxhash64(F.array_min("lines")), F.lit(buckets)).alias("bucket")
    members = clusters.select(bucket, "cluster", F.explode("lines").alias("line"))

    def confirm(members: pa.Table, lines: pa.Table) -> pa.Table:
        lines = lines.sort_by("line")
        parts = [p for chunk in lines["text"].chunks for p in word_slices(chunk, ALPHANUMERIC)]
        size = np.concatenate([np.diff(p.first) for p in parts])
        hashes = np.concatenate([p.hashes() for p in parts])
        names, ends = lines["line"].to_numpy(), np.cumsum(size)
        starts, label, sketch = ends - size, np.arange(len(names)), _sketches(hashes, size, 8)
        cluster, place = members["cluster"].to_numpy(), np.searchsorted(names, members["line"].to_numpy())
        order = np.lexsort([size[place], cluster])
        cluster, place = cluster[order], place[order]

        for left, right in near_pairs(cluster, size[place], sketch[place], similarity):
            left, right = place[left], place[right]
            most = _allowed(size[right], similarity)
            apart = label[left] != label[right]
            for a, b, edits in zip(left[apart].tolist(), right[apart].tolist(), most[apart].tolist()):
                if label[a] != label[b] and within_edits(hashes[starts[a]:ends[a]], hashes[starts[b]:ends[b]], edits):
                    merge_labels(label, np.array([a]), np.array([b]))
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": pa.array(names[linked], pa.int64()), "b": pa.array(names[label[linked]], pa.int64())})

    wanted = members.select("bucket", "line").distinct().toDF("home", "line").join(texts, "line")
    return members.groupBy("bucket").cogroup(wanted.groupBy("home")).applyInArrow(confirm, "a long, b long")


def document_key(id_col: str, text_col: str) -> Column:
    """A 64-bit name of a row's id and text; rows that repeat both count as one document."""
    return F.xxhash64(id_col, text_col)


def repeated_lines(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(document, removed)``: the numbers (from 0) of the lines to remove, for each document that has any.

    Lines are compared by their words, A-Z lower-cased. Lines with the same
    words are equal; others are linked if the words to insert, delete or
    replace are at most ``1 - similarity`` of the longer one. Of all lines that links
    connect, the occurrence in the document with the smallest id stays (a null
    id comes last), there the first. Lines without words are never removed.
    A text without line breaks is one line; comparing two such texts takes time
    in proportion to the square of the part in which they differ.
    """
    document = document_key(id_col, text_col).alias("document")
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "number", "document")
    lines = stored(docs.select(F.col(id_col).alias("id"), document, F.explode(_line_marks()(F.col(text_col))).alias("m"))
                   .select("id", "document", "m.*"), "lines")
    distinct = stored(lines.groupBy("line").agg(F.min(place).alias("place"), F.count("*").alias("n")), "distinct-lines")
    clusters = stored(_clusters(docs, text_col, lines.agg(F.sum("size")).first()[0] or 0, similarity), "line-clusters")
    texts = _line_texts(docs, text_col, clusters.select(F.explode("lines").alias("line")).distinct())
    groups = stored(connected_components(_links(clusters, texts, similarity)).toDF("line", "component"), "line-groups")
    grouped = distinct.join(groups, "line", "left").where("n > 1 OR component IS NOT NULL")
    grouped = grouped.select("line", F.coalesce("component", "line").alias("component"), "place")
    kept = grouped.groupBy("component").agg(F.min("place").alias("kept"))
    kept = grouped.join(kept, "component").select("line", "kept.document", "kept.number")
    again = lines.join(kept.toDF("line", "kept_document", "kept_number"), "line").where(
        "document != kept_document OR number != kept_number")
    return again.groupBy("document").agg(F.array_sort(F.collect_set("number")).alias("removed"))


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
                          size_col: str | None = None) -> DataFrame:
    """``docs`` without repeated lines; documents of which nothing is left are dropped.

    Other columns stay as they are, but for ``size_col``, which is set to the
    new number of characters. Documents that had no words to begin with stay.
    """
    document, removed = free_name(docs, "document"), free_name(docs, "removed")
    found = repeated_lines(docs, similarity, id_col, text_col).toDF(document, removed)
    joined = docs.withColumn(document, document_key(id_col, text_col)).join(found, document, "left")
    left = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, n: ~F.array_contains(removed, n)), "\n")
    text = F.when(F.col(removed).isNull(), F.col(text_col)).otherwise(left)
    out = joined.withColumn(text_col, text).where(
        F.col(removed).isNull() | F.col(text_col).rlike(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"))
    if size_col:
        out = out.withColumn(size_col, F.length(text_col).cast(docs.schema[size_col].dataType))
    return out.select(*docs.columns)


def repeated_line_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_removed and the numbers of its removed lines, in order."""
    found = repeated_lines(docs)
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return (docs.select("doc_id", document_key("doc_id", "text").alias("document")).join(found, "document", "left")
            .select("doc_id", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed_lines")))
