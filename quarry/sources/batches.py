"""Tables that grow by batches: each batch is written once and counts once.

A store is a folder with the rows of every written batch (``rows``) and a log
of the finished ones (``applied``). A batch joins the table by its log entry
alone, so whatever a crash leaves half written is never read, and the batch can
simply be sent again. A batch that the log already names is not written again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import append_table, read_table_if_exists

_LOG = "batch_id string, part string"


def add_batch(rows: DataFrame, store: str, batch_id: str) -> bool:
    """Write ``rows`` as one batch of ``store``; False if the store already has a batch of this id."""
    spark = rows.sparkSession
    log = read_table_if_exists(spark, f"{store}/applied", _LOG)
    if log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count():
        return False
    part = f"batch-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(f"{store}/rows/part={part}")
    append_table(spark.createDataFrame([(batch_id, part)], _LOG), f"{store}/applied")
    return True


def read_batches(spark: SparkSession, store: str) -> DataFrame:
    """The rows of all finished batches; of a batch that two writers finished at once, only one copy."""
    log = spark.read.schema(_LOG).parquet(f"{store}/applied")
    parts = log.groupBy("batch_id").agg(F.min("part").alias("part")).select("part")
    return spark.read.parquet(f"{store}/rows").join(parts, "part", "left_semi").drop("part")
