"""Recommender jobs that save, serve and compare models, against plain SQL and small cases."""

import random
import threading

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from quarry.operators import ratings as ops
from quarry.operators import recommend as cf
from quarry.plans import ratings, recommenders
from quarry.sources import files


@pytest.mark.parametrize("name", ["rated_isbn_resolution", "new_reader_recommendations", "recommendation_hit_rate"])
def test_matches_sql(spark, folder, name):
    df = getattr(recommenders, name)(spark, folder)
    assert_same(df, folder, getattr(recommenders, name.upper() + "_SQL"))


def test_evaluations_start_from_saved_tables(spark, small, tmp_path):
    store = str(tmp_path / "saved")
    rows = {r.name: r.rows for r in recommenders.recommender_artifacts_save(spark, small, store).collect()}
    assert rows == {name: spark.read.parquet(f"{store}/{name}").count() for name in rows} and len(rows) == 7
    for model, job in (("ubcf", ratings.ubcf_evaluation), ("ibcf", ratings.ibcf_evaluation)):
        saved, fresh = recommenders.saved_evaluation(spark, store, model).first(), job(spark, small).first()
        assert tuple(saved)[:4] == tuple(fresh)[:4]
        assert saved.rmse == pytest.approx(fresh.rmse)


def test_a_damaged_table_fails_its_check(spark, tmp_path, monkeypatch):
    df = spark.range(5).selectExpr("id", "CAST(id AS STRING) AS name")
    assert files.write_checked(df, str(tmp_path / "whole"))[1] == 5
    assert files.write_checked(df.where("id > 9"), str(tmp_path / "empty"))[1] == 0
    write = files.write_table
    monkeypatch.setattr(files, "write_table", lambda df, path: write(df.where("id != 3"), path))
    with pytest.raises(RuntimeError, match="does not read back"):
        files.write_checked(df, str(tmp_path / "damaged"))


def test_mistyped_isbns_find_their_book(spark):
    # Made-up isbns: separators, a letter for a zero, the long form, another check character, and hopeless ones.
    typed = ["0123456789", "0-123-45678-9", "O12345678X", "978-0123456781", "012345678", "01234567", "abc", None]
    books = spark.createDataFrame(
        [("0123456789", "T", "A", 2000, "P"), ("0000000001", "T", "A", 2000, "P"), ("555", None, "A", 2000, "P")],
        "isbn string, book_title string, book_author string, year_of_publication int, publisher string")
    rated = spark.createDataFrame([(1, i, 5) for i in typed] + [(2, "555", 5)] * 2,
                                  "user_id bigint, isbn string, book_rating int")
    found = {r.isbn: (r.match, r.book_isbn, r.n_rows) for r in ops.resolve_isbns(rated, books).collect()}
    repaired, unmatched = ("repaired", "0000000001", 1), ("unmatched", None, 1)
    assert found == dict(zip(typed, [("exact", "0000000001", 1)] + [repaired] * 4 + [unmatched] * 3)) | {
        "555": ("exact", "555", 2)}


def test_only_the_best_candidates_leave_a_task(spark, monkeypatch):
    # Made-up ratings and neighbours: every book is near one of three popular ones, and many scores are equal.
    rng = random.Random(4)
    near = [(f"b{i:03}", f"b{j:03}", rng.choice([0.0, 0.5, 0.75, 1.0])) for i in range(200) for j in {i % 3, rng.randrange(9)} - {i}]
    cells = [(u, f"b{i:03}", rng.randrange(-3, 4) / 2) for u in range(40) for i in rng.sample(range(12), 4)]
    items = spark.createDataFrame(near, "isbn string, neighbor_isbn string, sim double")
    known = spark.createDataFrame(cells, "user_id long, isbn string, centered double")
    means = known.select("user_id").distinct().withColumn("mean", F.col("user_id") / 10)
    monkeypatch.setattr(cf, "ITEMS_PER_BLOCK", 70)
    monkeypatch.setattr(cf, "TERMS_AT_ONCE", 300)

    def first(df):
        rows = sorted((r.user_id, -round(r.prediction, 9), -round(r.support, 9), r.isbn) for r in df.collect())
        return [r for i, r in enumerate(rows) if i < 5 or rows[i - 5][0] != r[0]], len(rows)

    whole, candidates = first(cf.ibcf_scores(items, known, means))
    best, returned = first(cf.ibcf_scores(items, known, means, best=5))
    assert [(r[0], r[3]) for r in best] == [(r[0], r[3]) for r in whole]
    assert [r[1:3] for r in best] == [pytest.approx(r[1:3]) for r in whole]
    assert len(best) == 200 and returned <= 40 * 5 * 4 < candidates


def test_models_are_judged_side_by_side(spark, small, monkeypatch):
    # Each list waits until another one is being made.
    both, top = threading.Barrier(2, timeout=60), cf.recommend_top_n
    monkeypatch.setattr(cf, "recommend_top_n", lambda *args: both.wait() is None or top(*args))
    assert recommenders.recommendation_hit_rate(spark, small, folds=1).count() == 20
