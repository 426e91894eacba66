"""Distinct readers of any range of rating batches, from one small summary for each batch.

A summary is a HyperLogLog sketch of the batch's readers and the number of its
rows. Its size does not depend on the ratings, and summaries merge without loss,
so a reader of several batches counts once. The ratings are read a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.batches import add_batch, read_batches

# 2 ** 14 registers: a standard error of 0.8%, and 16 KB for a summary at most.
_PRECISION = 14


def store_summaries(ratings: DataFrame, store: str, load: str) -> bool:
    """Add a summary of each ``batch`` in ``ratings`` to ``store``; False if the store already has this ``load``."""
    found = ratings.groupBy("batch").agg(F.count(F.lit(1)).alias("n_ratings"),
                                         F.hll_sketch_agg("user_id", F.lit(_PRECISION)).alias("readers"))
    return add_batch(found, store, load)


def readers_by_range(spark: SparkSession, store: str, batches: int) -> DataFrame:
    """``(first_batch, last_batch, n_ratings, n_readers)`` for every range of the batches 1 to ``batches``."""
    ranges = [(first, last) for first in range(1, batches + 1) for last in range(first, batches + 1)]
    ranges = spark.createDataFrame(ranges, "first_batch int, last_batch int")
    members = ranges.withColumn("batch", F.explode(F.sequence("first_batch", "last_batch")))
    merged = members.join(read_batches(spark, store), "batch", "left").groupBy("first_batch", "last_batch").agg(
        F.coalesce(F.sum("n_ratings"), F.lit(0)).alias("n_ratings"), F.hll_union_agg("readers").alias("readers"))
    readers = F.when(F.col("n_ratings") > 0, F.hll_sketch_estimate("readers")).otherwise(0)
    return merged.select("first_batch", "last_batch", "n_ratings", readers.cast("bigint").alias("n_readers"))
