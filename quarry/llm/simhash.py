"""Near-duplicate documents by SimHash, found by exact comparison of tiles of fingerprints.

Each distinct fingerprint belongs to a cell: the number of set bits in each of
its four quarters. Two fingerprints that differ in at most ``radius`` bits have
counts that differ by at most ``radius`` in sum, so only tiles of such cells are
compared, with exclusive-or and bit counts over whole tiles. Copies share a
fingerprint and are compared once; a tile pair returns a spanning set of its
links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, merge_labels
from quarry.llm.frames import free_name, stored
from quarry.llm.textarrays import NOT_SPACE, Words, majority_bits, word_slices

QUARTERS = 4
TILE = 4096
SEED = 42


def _shingle_hashes(part: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of ``size`` words joined by spaces, and the number of runs of each text."""
    inside = NOT_SPACE[part.text]
    kept = inside.copy()
    kept[part.ends[part.ends < len(kept)]] = True
    moved = np.cumsum(kept) - kept
    text = memoryview(np.where(inside, part.text, np.uint8(0x20))[kept].tobytes())
    starts = moved[part.starts]
    ends = starts + part.ends - part.starts
    n_words = np.diff(part.first)
    runs = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    at = np.arange(runs.sum()) + np.repeat(part.first[:-1] - (np.cumsum(runs) - runs), runs)
    last = np.minimum(at + size, np.repeat(part.first[1:], runs)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[at].tolist(), ends[last].tolist())
    return np.fromiter((digest(text[a:b], SEED) for a, b in spans), np.uint64, len(at)), runs


def fingerprint_column(text_col: str, shingle: int):
    """The SimHash fingerprint of a text column as a bigint; a text without words, or null, has 0."""
    @F.arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [majority_bits(*_shingle_hashes(part, shingle)) for part in word_slices(texts, NOT_SPACE)]
            yield pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))
    return fingerprint(F.col(text_col))


def _tile_links(radius: int):
    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def links(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            found, sizes = [], []
            for k in range(len(left)):
                a = left[k].values.to_numpy().view(np.uint64)
                b = right[k].values.to_numpy().view(np.uint64)
                both = np.concatenate([a, b])
                label = np.arange(len(both))
                for at in range(0, len(a), 256):
                    near = np.bitwise_count(a[at:at + 256, None] ^ b) <= radius
                    if near.any():
                        i, j = np.nonzero(near)
                        merge_labels(label, i + at, j + len(a))
                linked = np.flatnonzero(both[label] != both)
                found.append(np.stack([both[linked], both[label[linked]]]))
                sizes.append(len(linked))
            a, b = np.concatenate([np.zeros((2, 0), np.uint64), *found], axis=1).view(np.int64)
            yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()),
                                           pa.StructArray.from_arrays([pa.array(a), pa.array(b)], ["a", "b"]))
    return links


def close_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct bigints in ``fingerprint`` at most ``radius`` bits apart."""
    quarter = 64 // QUARTERS
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", quarter * k).bitwiseAND(F.lit((1 << quarter) - 1)))
              for k in range(QUARTERS)]
    cells = prints.select("fingerprint", F.array(*counts).alias("cell"))
    # At most 17 ** 4 cells exist, so this table has a fixed bound.
    tiles_of = cells.groupBy("cell").agg(F.ceil(F.count("*") / TILE).cast("int").alias("n"))
    tiles = stored(cells.join(F.broadcast(tiles_of), "cell")
                   .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), F.col("n")).cast("int").alias("tile"))
                   .agg(F.collect_list("fingerprint").alias("prints")), "simhash-tiles")
    steps = [s for s in product(range(-radius, radius + 1), repeat=QUARTERS)
             if sum(map(abs, s)) <= radius and s >= (0,) * QUARTERS]
    step = F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps]))
    near = (tiles.select("cell", "tile", step.alias("step"))
            .select("cell", "tile", F.zip_with("cell", "step", lambda c, s: c + s).alias("other"))
            .join(F.broadcast(tiles_of.select(F.col("cell").alias("other"), "n")), "other")
            .select("cell", "tile", "other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other_tile"))
            .where("cell != other OR tile <= other_tile"))
    pairs = near.join(tiles, ["cell", "tile"]).join(
        tiles.select(F.col("cell").alias("other"), F.col("tile").alias("other_tile"), F.col("prints").alias("others")),
        ["other", "other_tile"])
    return pairs.select(F.explode(_tile_links(radius)("prints", "others")).alias("link")).select("link.*")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Per document: its SimHash fingerprint and the group of documents that links of close fingerprints connect.

    Columns: the id, ``fingerprint`` (bigint) and ``component_id``, the
    smallest id of the group. Words are runs of non-space characters, A-Z
    lower-cased; runs of ``shingle`` words are hashed, repeats included, and a
    shorter text is hashed whole. Texts without words (null ones too) all have
    fingerprint 0. A document without an id takes part, but names no group.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprint_column(text_col, shingle).alias("fingerprint")),
                    "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(close_fingerprints(distinct, radius))
    linked = groups.join(distinct, groups.node == distinct.fingerprint).select("fingerprint", "component", "first_id")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("group_id"))
    named = distinct.join(linked.join(smallest, "component").select("fingerprint", "group_id"), "fingerprint", "left")
    named = named.select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def remove_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with its columns unchanged.

    Rows that repeat an id and a fingerprint count as one document. Documents
    without an id stay. Only the ids that have to go are looked up, so the
    texts stay where they are as long as these are few.
    """
    id_name, print_name = free_name(docs, "listed_id"), free_name(docs, "fingerprint")
    groups = near_duplicate_groups(docs.where(F.col(id_col).isNotNull()), shingle, radius, id_col, text_col)
    groups = stored(groups.toDF(id_name, print_name, "component_id"), "near-duplicates")
    first = groups.where(F.col(id_name) == F.col("component_id"))
    repeated = stored(groups.groupBy(id_name).count().where("count > 1").select(id_name), "repeated-ids")
    later = groups.where(F.col(id_name) != F.col("component_id")).select(id_name)
    listed = stored(later.union(repeated).distinct(), "listed-ids")
    # Of an id that several rows have, each fingerprint is judged on its own.
    several = (docs.join(repeated, docs[id_col] == repeated[id_name], "left_semi")
               .withColumn(print_name, fingerprint_column(text_col, shingle)).dropDuplicates([id_col, print_name]))
    kept = several.join(first.select(F.col(id_name), F.col(print_name).alias("kept_print")),
                        (F.col(id_col) == F.col(id_name)) & (F.col(print_name) == F.col("kept_print")), "left_semi")
    return docs.join(listed, docs[id_col] == listed[id_name], "left_anti").union(kept.select(*docs.columns))


def near_duplicate_report(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hexadecimal digits) and component_id."""
    groups = near_duplicate_groups(docs, shingle, radius)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
