"""Streaming upsert of raw grid readings into a table of current cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.grid import CELL_KEYS, parse_readings

CHANGE_SCHEMA = ("respondent string, type string, ts timestamp_ntz, value double, "
                 "loaded_at timestamp, reading_id bigint, batch_id bigint")


def start_current_cells(raw: DataFrame, changes: str, quarantine: str, checkpoint: str,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Start the upsert of a raw-readings stream; returns the running queries.

    * Rows whose hour text does not parse go to ``quarantine`` (a Parquet file
      sink, exactly-once through its own commit log) with a reason.
    * Parsed rows update the state of their cell ``(respondent, type, ts)``:
      the state is the row with the latest ``loaded_at``, ties to the largest
      ``reading_id``. No watermark: late rows are never dropped.
    * Each micro-batch appends the cells it changed to ``changes``.
    """
    parsed = parse_readings(raw)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    bad = (parsed.where(F.col("ts").isNull())
           .withColumn("reason", F.lit("unparsable_period")))
    q_bad = (bad.writeStream.format("parquet").option("path", quarantine)
             .option("checkpointLocation", f"{checkpoint}/quarantine")
             .trigger(**trigger).start())

    cells = (parsed.where(F.col("ts").isNotNull()).groupBy(*CELL_KEYS)
             .agg(F.max(F.struct("loaded_at", "reading_id", "value")).alias("_w")))

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*CELL_KEYS, "_w.value", "_w.loaded_at", "_w.reading_id",
                      F.lit(batch_id).cast("bigint").alias("batch_id"))
         .write.mode("append").parquet(changes))

    q_cells = (cells.writeStream.outputMode("update").foreachBatch(append_changes)
               .option("checkpointLocation", f"{checkpoint}/cells")
               .trigger(**trigger).start())
    return [q_bad, q_cells]


def current_cells(spark: SparkSession, changes: str) -> DataFrame:
    """The current-cells table: the winning change per cell."""
    log = spark.read.schema(CHANGE_SCHEMA).parquet(changes)
    best = log.groupBy(*CELL_KEYS).agg(F.max(F.struct("loaded_at", "reading_id", "value")).alias("_w"))
    return best.select(*CELL_KEYS, "_w.value", "_w.loaded_at", "_w.reading_id")


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish, re-raising any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
