"""Merging batches of ratings into a stored matrix, also after a crash."""

import pytest

from quarry.plans import ratings
from quarry.session import run_dir
from quarry.sources import batches

RATINGS = "user_id bigint, isbn string, book_rating int"


def _cells(df):
    return sorted(tuple(r) for r in df.select("user_id", "isbn", "rating", "n_rows").collect())


def test_batch_merges_once(spark):
    store = f"{run_dir(spark, 'test-ratings')}/matrix"
    first = spark.createDataFrame([(1, "a", 5), (1, "a", 4), (1, "b", 9), (2, "b", 0)], RATINGS)
    later = spark.createDataFrame([(1, "a", 7), (3, "c", 2), (3, "bad isbn", 2)], RATINGS)
    assert _cells(ratings.merge_rating_batch(spark, store, first, "first")) == [(1, "a", 5, 2), (1, "b", 9, 1)]
    for _ in range(2):
        merged = ratings.merge_rating_batch(spark, store, later, "later")
        assert _cells(merged) == [(1, "a", 7, 3), (1, "b", 9, 1), (3, "c", 2, 1)]


def test_rerun_after_a_crash_between_rows_and_log(spark, monkeypatch):
    store = f"{run_dir(spark, 'test-ratings')}/matrix"
    first = spark.createDataFrame([(1, "a", 5)], RATINGS)
    later = spark.createDataFrame([(1, "a", 7), (2, "a", 3)], RATINGS)
    ratings.merge_rating_batch(spark, store, first, "first")

    def crash(*_):
        raise OSError("lost before the log entry")

    with monkeypatch.context() as patched:
        patched.setattr(batches, "append_table", crash)
        with pytest.raises(OSError):
            ratings.merge_rating_batch(spark, store, later, "later")
    assert _cells(ratings.merge_rating_batch(spark, store, first, "first")) == [(1, "a", 5, 1)]
    assert _cells(ratings.merge_rating_batch(spark, store, later, "later")) == [(1, "a", 7, 2), (2, "a", 3, 1)]
