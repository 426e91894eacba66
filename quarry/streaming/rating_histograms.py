"""Rating-frequency histograms kept current over a stream of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

CHANGE_SCHEMA = "kind string, key string, n bigint, batch_id bigint"


def start_rating_counts(ratings: DataFrame, readers: DataFrame, changes: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the running counts per user (registered readers only) and per isbn.

    ``ratings`` is a stream of ``(user_id, isbn, book_rating)`` rows in any
    order; ``readers`` is a static table joined to the stream. The state holds
    one running count per key; each micro-batch appends the keys whose counts
    changed, with their new counts, to ``changes``.
    """
    users = (ratings.join(readers.select("user_id"), "user_id", "left_semi")
             .select(F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("key")))
    books = ratings.select(F.lit("book").alias("kind"), F.col("isbn").alias("key"))
    counts = users.unionByName(books).groupBy("kind", "key").agg(F.count(F.lit(1)).alias("n"))

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.select("kind", "key", F.col("n").cast("bigint"), F.lit(batch_id).cast("bigint").alias("batch_id"))
         .write.mode("append").parquet(changes))

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (counts.writeStream.outputMode("update").foreachBatch(append_changes)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def histograms(spark: SparkSession, changes: str) -> DataFrame:
    """``(kind, num_ratings, bin_size)`` from the latest count of every key.

    Counts only grow, so the latest count of a key is its largest logged count.
    """
    log = spark.read.schema(CHANGE_SCHEMA).parquet(changes)
    latest = log.groupBy("kind", "key").agg(F.max("n").alias("num_ratings"))
    return (latest.groupBy("kind", "num_ratings").agg(F.count(F.lit(1)).alias("bin_size"))
            .select("kind", F.col("num_ratings").cast("bigint"), F.col("bin_size").cast("bigint")))
