"""Loading the raw tables by name, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw tables. Reading with a schema avoids inference
# and makes a drifted file fail loudly instead of silently changing types.
SCHEMAS = {
    "grid_areas": "area_code string, area_name string, eastern_offset_hours int, interconnect string",
    "grid_readings": ("reading_id bigint, period string, respondent string, type string, "
                      "value double, loaded_at timestamp"),
    "profiles": (
        "profile_id bigint, age int, status string, sex string, orientation string, "
        "body_type string, diet string, drinks string, drugs string, education string, "
        "ethnicity string, height double, income int, job string, last_online string, "
        "location string, offspring string, pets string, religion string, sign string, "
        "smokes string, speaks string, essay0 string, essay1 string, essay2 string, "
        "essay3 string, essay4 string, essay5 string, essay6 string, essay7 string, "
        "essay8 string, essay9 string"),
    "readers": "user_id bigint, location string, age double",
    "books": ("isbn string, book_title string, book_author string, "
              "year_of_publication int, publisher string"),
    "book_ratings": "user_id bigint, isbn string, book_rating int",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (one Parquet dataset per table)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def load_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, folder, n) for n in names]


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` over at least ``min_partitions`` partitions (default: the cluster's cores).

    For CPU-heavy row work on a table whose files give fewer input splits
    than there are cores. A large table already has more splits than cores
    and is returned unchanged, so no shuffle is added where it would cost
    more than it gives.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
