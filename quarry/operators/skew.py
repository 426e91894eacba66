"""Joins that stay balanced when a few keys hold a large share of the rows.

A hash join sends all rows of one key to one task. When a key holds, say, a
third of one side, that task does a third of the work. :func:`salted_join`
counts the pairs that each key will produce, spreads the large side's rows of
each hot key over several buckets, and copies the small side's rows of that key
into every one of them. The more pairs a key produces, the more buckets it
gets, so a bucket's work does not grow with the data. Other keys keep a single
bucket, so only hot keys pay for the copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIRS_PER_BUCKET = 5_000_000


def hot_keys(big: DataFrame, small: DataFrame, key: str, bucket_pairs: int = PAIRS_PER_BUCKET) -> DataFrame:
    """``(key, _salts)``: the keys that produce over ``bucket_pairs`` pairs, and the buckets they need.

    A key gets at most one bucket for each of its rows in ``big``.
    """
    count = F.count(F.lit(1)).cast("double")
    pairs = (big.groupBy(key).agg(count.alias("_rows"))
             .join(small.groupBy(key).agg(count.alias("_copies")), key)
             .withColumn("_buckets", F.ceil(F.col("_rows") * F.col("_copies") / bucket_pairs)))
    return pairs.where("_buckets > 1 AND _rows > 1").select(key, F.least("_rows", "_buckets").cast("int").alias("_salts"))


def salted_join(big: DataFrame, small: DataFrame, key: str, spread_by: str,
                bucket_pairs: int = PAIRS_PER_BUCKET) -> DataFrame:
    """Inner equi-join of ``big`` and ``small`` on ``key``, hot keys spread over several tasks.

    ``spread_by`` is a column of ``big`` whose hash picks a row's bucket; the
    bucket is a function of the row, so a recomputed task after an executor
    loss puts every row in the same bucket again. The result is exactly the
    plain inner join. The list of hot keys carries no broadcast hint: the
    planner broadcasts it by its measured size. Both sides are read more than
    once, so pass tables that are cheap to read.
    """
    hot = hot_keys(big, small, key, bucket_pairs)
    salts = F.coalesce("_salts", F.lit(1))
    b = big.join(hot, key, "left").withColumn("_salt", F.pmod(F.xxhash64(spread_by), salts).cast("int")).drop("_salts")
    s = small.join(hot, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("_salts")
    return b.join(s, [key, "_salt"]).drop("_salt")
