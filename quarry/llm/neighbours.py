"""Approximate nearest neighbours with a navigable small-world graph for each shard.

Vectors are dealt into shards of a bounded size. In each shard, vectors enter a
layered graph one after another and are linked to diverse near ones among those
before them; early links are long and late ones short, which lets a search walk
quickly towards any target. The graphs are stored as flat neighbour arrays, each
query walks every shard's graph, and the shards' results are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.frames import stored

SHARD = 8192
QUERY_BLOCK = 1024


def _diverse_links(unit: np.ndarray, m: int, n_near: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector to up to ``m`` near ones before it, skipping those closer to a chosen one than to it."""
    sources, targets = [], []
    for at in range(0, len(unit), 1024):
        block = unit[at:at + 1024]
        likeness = block @ unit[:at + len(block)].T
        likeness[np.arange(likeness.shape[1]) >= np.arange(at, at + len(block))[:, None]] = -np.inf
        k = min(n_near, likeness.shape[1])
        near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        score = np.take_along_axis(likeness, near, 1)
        order = np.argsort(-score, axis=1)
        near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
        between = np.einsum("nkd,njd->nkj", unit[near], unit[near])
        chosen = np.zeros(near.shape, bool)
        for r in range(k):
            closest = np.where(chosen, between[:, r], -np.inf).max(axis=1)
            chosen[:, r] = (score[:, r] > closest) & (chosen.sum(1) < m) & np.isfinite(score[:, r])
        row, column = np.nonzero(chosen)
        sources.append(row + at)
        targets.append(near[row, column])
    return np.concatenate(sources), np.concatenate(targets)


def build_graph(vectors: np.ndarray, m: int = 16, n_near: int = 48, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Flat neighbour arrays of all layers: neighbours of entry e are links[starts[e]:starts[e + 1]].

    Layer l holds the vectors 0 to n / m ** l; its entry for vector v is at
    the sum of the layers below plus v. Vectors must be in random order.
    """
    unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    starts, links, size = [np.zeros(1, np.int64)], [], len(unit)
    while size:
        a, b = _diverse_links(unit[:size], m, n_near)
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        links.append(b[np.argsort(a, kind="stable")])
        starts.append(starts[-1][-1] + np.cumsum(np.bincount(a, minlength=size)))
        size //= m
    return np.concatenate(starts).astype(np.int32), np.concatenate(links).astype(np.int32)


def search_graph(unit: np.ndarray, starts: np.ndarray, links: np.ndarray, query: np.ndarray, k: int, width: int,
                 m: int = 16) -> np.ndarray:
    """About the ``k`` nearest vectors to ``query``, nearest first, keeping the ``width`` best while walking."""
    sizes = [len(unit)]
    while sizes[-1] >= m:
        sizes.append(sizes[-1] // m)
    best = [(float(unit[0] @ query), 0)]
    for layer in range(len(sizes) - 1, -1, -1):
        first, keep = sum(sizes[:layer]), width if layer == 0 else 4
        seen = np.zeros(sizes[layer], bool)
        seen[[v for _, v in best]] = True
        waiting = [(-s, v) for s, v in best]
        heapq.heapify(waiting)
        heapq.heapify(best)
        while waiting:
            score, at = heapq.heappop(waiting)
            if len(best) >= keep and -score < best[0][0]:
                break
            near = links[starts[first + at]:starts[first + at + 1]]
            near = near[~seen[near]]
            seen[near] = True
            likeness = unit[near] @ query
            if len(best) >= keep:
                close = likeness > best[0][0]
                near, likeness = near[close], likeness[close]
            for s, v in zip(likeness.tolist(), near.tolist()):
                if len(best) < keep:
                    heapq.heappush(best, (s, v))
                elif s > best[0][0]:
                    heapq.heapreplace(best, (s, v))
                else:
                    continue
                heapq.heappush(waiting, (-s, v))
    return np.array([v for _, v in sorted(best, reverse=True)[:k]])


def _build(table: pa.Table) -> pa.Table:
    table = table.sort_by([("order", "ascending"), ("vector_id", "ascending")])
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    starts, links = build_graph(vectors)
    return pa.table({"shard": table["shard"][:1], "dims": [vectors.shape[1]], "ids": [table["vector_id"].to_numpy().tobytes()],
                     "vectors": [vectors.tobytes()], "starts": [starts.tobytes()], "links": [links.tobytes()]})


def _search(k: int, width: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                get = lambda name, kind: np.frombuffer(batch[name][row].as_buffer(), kind)
                ids, starts, links = get("ids", np.int64), get("starts", np.int32), get("links", np.int32)
                vectors = get("vectors", np.float64).reshape(len(ids), -1)
                length = np.linalg.norm(vectors, axis=1)
                unit = (vectors / length[:, None]).astype(np.float32)
                queries = batch["queries"][row].values
                wanted = queries.field("vector").flatten().to_numpy().reshape(len(queries), -1)
                found = []
                for name, query in zip(queries.field("vector_id").to_pylist(), wanted):
                    size = np.linalg.norm(query)
                    near = search_graph(unit, starts, links, (query / size).astype(np.float32), k, width)
                    found.append((np.full(len(near), name), ids[near], vectors[near] @ query / (length[near] * size)))
                asked, near, score = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_pydict({"asked": asked, "near": near, "score": score})
    return search


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and all components finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", width: int = 96) -> DataFrame:
    """The ``k`` nearest vectors by cosine for each row where ``is_query`` holds, itself excluded.

    Columns: query_id, rank (from 1), the neighbour's id under ``id_col`` and
    score, the cosine in double precision. Nearest first, ties to the smaller
    id; fewer rows where there are fewer candidates. Every vector is indexed.
    Equal vectors are indexed once and represented by their smallest id; their
    first k + 1 ids can all be returned. Unusable vectors (null, zero, or with
    a null or non-finite component) and rows without an id take no part;
    vectors are compared with those of the same length only. Rows repeating an
    id and vector count once.
    """
    rows = (vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
            .select(F.col(id_col).alias("id"), F.transform(vector_col, lambda x: x.cast("double")).alias("vector"),
                    F.coalesce(is_query, F.lit(False)).alias("asked")).distinct())
    same = Window.partitionBy("vector").orderBy("id")
    copies = rows.select("id", "vector", F.row_number().over(same).alias("n")).where(F.col("n") <= k + 1)
    firsts = stored(copies.groupBy("vector").agg(F.min("id").alias("vector_id"), F.sort_array(F.collect_list("id"))
                                                 .alias("copies")), "vectors")
    asked = stored(rows.where("asked").join(firsts.select("vector", "vector_id"), "vector")
                   .select(F.col("id").alias("query_id"), "vector_id", "vector"), "queries")
    searched = asked.groupBy("vector_id").agg(F.first("vector").alias("vector"))
    shards, blocks = 1 + firsts.count() // SHARD, 1 + searched.count() // QUERY_BLOCK
    order = F.xxhash64("vector_id", F.lit("order"))
    graphs = stored(firsts.select("vector_id", "vector", order.alias("order"), F.size("vector").alias("dims"),
                                  F.pmod(F.xxhash64("vector_id"), F.lit(shards)).alias("shard"))
                    .groupBy("shard", "dims")
                    .applyInArrow(_build, "shard long, dims long, ids binary, vectors binary, starts binary, "
                                           "links binary"), "graphs")
    query_blocks = stored(searched.groupBy(F.size("vector").cast("long").alias("dims"),
                                           F.pmod(F.xxhash64("vector_id"), F.lit(blocks)).alias("block"))
                          .agg(F.collect_list(F.struct("vector_id", "vector")).alias("queries")), "query_blocks")
    # Every block of queries goes to every shard. Their pairs grow with both, so each task reads its own pairs from
    # the two stored tables; a broadcast or a shuffle would have to hold a copy of the queries for every shard.
    found = (graphs.join(query_blocks.hint("shuffle_replicate_nl"), "dims").drop("shard", "dims", "block")
             .mapInArrow(_search(k + 3, width), "asked long, near long, score double"))
    merged = Window.partitionBy("asked").orderBy(F.desc("score"), "near")
    found = found.withColumn("n", F.row_number().over(merged)).where(F.col("n") <= k + 1)
    spread = (found.join(firsts.select(F.col("vector_id").alias("near"), F.explode("copies").alias(id_col)), "near")
              .join(asked.select("query_id", F.col("vector_id").alias("asked")), "asked")
              .where(F.col("query_id") != F.col(id_col)))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (spread.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", id_col, "score"))
