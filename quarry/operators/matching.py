"""Who suits whom: each member's most similar members of the same place whom they could date."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 20_000  # members of one place whom a task compares with as many others
CHUNK = 500  # members compared at a time within a task


def distinct_profiles(profiles: DataFrame) -> DataFrame:
    """``(profile_id, location, sex, orientation)``. Of profiles that are equal in every column but ``profile_id``, the one with the smallest id.

    Nulls are equal to each other, but not to empty text. Rows are compared by
    a SHA-256 digest, so long texts stay where they are.
    """
    rest = [c for c in profiles.columns if c != "profile_id"]
    digest = F.sha2(F.to_json(F.struct(*rest), {"ignoreNullFields": "false"}), 256)
    first = F.min(F.struct("profile_id", "location", "sex", "orientation")).alias("p")
    return profiles.groupBy(digest).agg(first).select("p.*")


def _best(table: pa.Table, most: int) -> pa.Table:
    """The best matches of the members who ask, among those on offer, in one pair of blocks."""
    table = table.sort_by("profile_id")
    ids = table["profile_id"].to_numpy()
    vectors = table["features"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    length = np.sqrt((vectors ** 2).sum(1, keepdims=True))
    vectors = vectors / np.where(length > 0, length, 1)
    sex, seeks = (np.array(table[c].to_pylist()) for c in ("sex", "seeks"))
    asks, offered = (table[c].to_numpy() for c in ("asks", "offered"))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for own, wish in {*zip(sex.tolist(), seeks.tolist())}:
        others = np.flatnonzero(offered & ((sex == wish) | (wish == "fm")) & ((seeks == own) | (seeks == "fm")))
        members = np.flatnonzero(asks & (sex == own) & (seeks == wish))
        for start in range(0, len(members), CHUNK):
            mine = members[start:start + CHUNK]
            score = np.round(vectors[mine] @ vectors[others].T, 9)
            score[mine[:, None] == others] = -1
            row = np.arange(len(mine))
            for _ in range(min(most, len(others))):
                # The first of equal scores has the smallest id.
                best = score.argmax(1)
                top = score[row, best]
                found.append((ids[mine][top >= 0], ids[others[best]][top >= 0], top[top >= 0]))
                score[row, best] = -1
    return pa.table(dict(zip(("profile_id", "match_id", "similarity"), map(np.concatenate, zip(*found)))))


def block_pairs(members: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(location, a, b, profile_id, sex, seeks, features, asks, offered)``: the members of every pair of blocks.

    The rows are dealt out over as many tasks as they fill blocks, so a task
    holds a few blocks at most, however many members there are.
    """
    other = F.when(F.col("sex") == "f", "m").otherwise("f")
    seeks = (F.when(F.col("orientation") == "straight", other).when(F.col("orientation") == "gay", F.col("sex"))
             .when(F.col("orientation") == "bisexual", "fm"))
    able = members.withColumn("seeks", seeks).where("sex IN ('f', 'm') AND seeks IS NOT NULL AND location IS NOT NULL")
    sizes = able.groupBy("location").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
    # A member stands in each pair that its own block is part of.
    rows = sizes.agg(F.sum(F.col("n") * (2 * F.col("blocks") - 1))).first()[0] or 0
    tasks = max(members.sparkSession.sparkContext.defaultParallelism, -(-rows // block))
    placed = able.join(sizes, "location").withColumn("own", F.pmod(F.xxhash64("profile_id"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    # A pair of blocks holds those who ask and those on offer; a block paired with itself needs each member once.
    asking = F.transform(every, lambda b: F.struct(
        F.col("own").alias("a"), b.alias("b"), F.lit(True).alias("asks"), (b == F.col("own")).alias("offered")))
    offering = F.transform(F.filter(every, lambda b: b != F.col("own")), lambda a: F.struct(
        a.alias("a"), F.col("own").alias("b"), F.lit(False).alias("asks"), F.lit(True).alias("offered")))
    pairs = placed.select("location", "profile_id", "sex", "seeks", "features",
                          F.explode(F.concat(asking, offering)).alias("pair")).select("*", "pair.*").drop("pair")
    return pairs.repartition(tasks, "location", "a", "b")


def best_matches(members: DataFrame, most: int = 10, block: int = BLOCK) -> DataFrame:
    """``(profile_id, rank, match_id, similarity)``: each member's ``most`` most similar members who fit.

    ``members`` has ``profile_id, location, sex, orientation, features``. Two
    members fit if they share a location and each one's orientation allows the
    other's sex; nobody fits themselves. ``similarity`` is the cosine of the
    features, rounded to 9 decimals, and 0 for features without any weight; ties
    go to the smaller id. Unknown sexes, orientations and locations fit nobody.

    A place is cut into blocks of about ``block`` members and every pair of its
    blocks is compared in a task of its own, which returns only the best of
    them. So large places spread over many tasks and no match is missed.
    """
    found = block_pairs(members, block).groupBy("location", "a", "b").applyInArrow(
        lambda table: _best(table, most), "profile_id long, match_id long, similarity double")
    place = F.row_number().over(Window.partitionBy("profile_id").orderBy(F.desc("similarity"), "match_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most).select("profile_id", "rank", "match_id", "similarity")
