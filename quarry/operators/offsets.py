"""Rating predictions for everyone: the overall mean, plus how far a reader and a book usually are from it.

Unlike neighbour models, this one needs no dense matrix, so it also covers
readers with a single known rating and books that nobody else rated. An offset
from few ratings says little, so it is drawn towards 0: a reader's as if
``USER_PRIOR`` more ratings had been average, a book's likewise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER_PRIOR, ITEM_PRIOR = 2.0, 5.0


def _offset(name: str) -> Column:
    return F.coalesce(name, F.lit(0.0))


def fit_offsets(cells: DataFrame, keep: Callable[[str, DataFrame], DataFrame], steps: int = 5) -> tuple[DataFrame, DataFrame]:
    """``(user_id, user_offset, mean)`` and ``(isbn, item_offset)`` fitted to cells ``(user_id, isbn, rating)``.

    Books and readers take turns, each explaining what the other leaves.
    ``keep(name, table)`` writes a table and returns it read back, which ends
    the lineage of each step.
    """
    mean = F.lit(cells.agg(F.avg("rating")).first()[0]).cast("double")
    users = cells.select("user_id").distinct().withColumn("user_offset", F.lit(0.0))
    items = None
    for step in range(1, steps + 1):
        left = F.col("rating") - mean - _offset("user_offset")
        items = keep(f"items-{step}", cells.join(users.select("user_id", "user_offset"), "user_id").groupBy("isbn").agg(
            (F.sum(left) / (F.count(F.lit(1)) + ITEM_PRIOR)).alias("item_offset")))
        left = F.col("rating") - mean - _offset("item_offset")
        users = keep(f"users-{step}", cells.join(items, "isbn").groupBy("user_id").agg(
            (F.sum(left) / (F.count(F.lit(1)) + USER_PRIOR)).alias("user_offset"), mean.alias("mean")))
    return users, items


def predict_offsets(users: DataFrame, items: DataFrame, wanted: DataFrame, lo: float = 1.0, hi: float = 10.0) -> DataFrame:
    """``wanted`` with ``prediction``, between ``lo`` and ``hi``; unknown books have no offset.

    Every reader in ``wanted`` must be known.
    """
    score = F.col("mean") + F.col("user_offset") + _offset("item_offset")
    return (wanted.join(users, "user_id").join(items, "isbn", "left")
            .select(*wanted.columns, F.greatest(F.lit(lo), F.least(F.lit(hi), score)).alias("prediction")))
