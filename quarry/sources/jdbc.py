"""Extracting ratings from a relational database over JDBC.

Comparisons and the uncorrelated ``IN`` subqueries are pushed into the
database query; the isbn pattern check, which JDBC sources do not push down,
runs in Spark. Large tables are read in parallel slices of a numeric column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import ratings as ops


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Rows of ``query`` (a table name or a SELECT), sliced on ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if query.lstrip().lower().startswith("select"):
        if partition_column is not None:
            reader = reader.option("dbtable", f"({query}) AS q")
        else:
            reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", query)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    return reader.load()


def extract_ratings(spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                    ratings_table: str = "book_ratings", users_table: str = "readers",
                    books_table: str = "books", user_bounds: tuple[int, int] | None = None,
                    num_partitions: int = 8) -> dict[str, DataFrame]:
    """Valid ratings, and the users and books referenced by any rating row.

    ``user_bounds`` (lowest and highest user id) enables parallel reads
    sliced on ``user_id``.
    """
    part = {}
    if user_bounds is not None:
        part = dict(partition_column="user_id", lower=user_bounds[0], upper=user_bounds[1],
                    num_partitions=num_partitions)
    explicit = read_jdbc(spark, url,
                         f"SELECT user_id, isbn, book_rating FROM {ratings_table} "
                         "WHERE book_rating > 0 AND book_rating <= 10", properties, **part)
    users = read_jdbc(spark, url, f"SELECT * FROM {users_table} WHERE user_id IN "
                      f"(SELECT user_id FROM {ratings_table})", properties, **part)
    books = read_jdbc(spark, url, f"SELECT * FROM {books_table} WHERE isbn IN "
                      f"(SELECT isbn FROM {ratings_table})", properties)
    return {"ratings": ops.valid_ratings(explicit), "users": users, "books": books}
