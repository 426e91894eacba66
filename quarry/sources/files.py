"""Writing result tables and reading them back, plus delimited text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back.

    Reading back cuts the lineage: later steps start from the written files, so
    a lost executor costs a re-read, not a recomputation of the whole chain.
    The path must be new; nothing is overwritten.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_checked(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write ``df`` like :func:`write_table` and fail unless it reads back whole.

    The rows are counted and summed up by their hashes while they are written,
    and again from the written files. Returns the table and its row count.
    """
    source = Observation()
    measures = [F.count(F.lit(1)).alias("rows"),
                F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("checksum")]
    table = write_table(df.observe(source, *measures), path)
    found = table.agg(*measures).first().asDict()
    if table.dtypes != df.dtypes or found != source.get:
        raise RuntimeError(f"{path} does not read back as written: {found}, not {source.get}")
    return table, found["rows"]


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table, creating it if needed."""
    df.write.mode("append").parquet(path)


def read_table_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there."""
    try:
        reader = spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write a headed text file set to a new ``path``; quotes inside values are doubled."""
    (df.write.mode("errorifexists").option("header", True).option("sep", sep)
     .option("escape", '"').csv(path))


def read_delimited(spark: SparkSession, path: str, schema: str | None = None,
                   sep: str = ",", multiline: bool = False) -> DataFrame:
    """Read a headed delimited export. Quoted free text keeps embedded quotes."""
    reader = (spark.read.option("header", True).option("sep", sep)
              .option("multiLine", multiline).option("escape", '"'))
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)
