"""Models and counts that grow by batches of ratings, against a rebuild from all rows. All ratings are made up."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import recommend as cf
from quarry.plans import item_model, reader_counts

CELLS = "user_id long, isbn string, rating int"


def _cells(seed, users, n):
    rng = random.Random(seed)
    return [(u, f"b{i}", rng.randrange(1, 11)) for u in users for i in rng.sample(range(14), n)]


def _rebuilt(spark, rows):
    best = {}
    for user, isbn, rating in rows:
        best[user, isbn] = max(rating, best.get((user, isbn), 0))
    cells = spark.createDataFrame([(*k, v) for k, v in best.items()], CELLS).withColumn("role", F.lit(cf.TRAIN))
    return {(r.isbn, r.rank): (r.neighbor_isbn, pytest.approx(r.sim, abs=1e-9)) for r in
            cf.item_similarity(cf.center_ratings(cells), 5).collect()}


def test_an_updated_model_equals_a_rebuilt_one(spark, tmp_path):
    store = str(tmp_path / "model")
    # User 99 rates all books alike, which gives a zero denominator.
    first = _cells(1, range(30), 6) + [(99, f"b{i}", 5) for i in range(4)]
    second = _cells(2, range(0, 40, 3), 5) + [(99, "b7", 5)]
    assert item_model.update_item_model(store, spark.createDataFrame(first, CELLS), "first")
    before = {(r.i, r.j): r.sim for r in item_model.stored_similarity(spark, store).collect()}
    batch = spark.createDataFrame(second + second[:3], CELLS)
    assert item_model.update_item_model(store, batch, "second")
    written = spark.read.parquet(f"{store}/rows").count()
    assert not item_model.update_item_model(store, batch, "second")
    assert spark.read.parquet(f"{store}/rows").count() == written
    after = cf.nearest_items(item_model.stored_similarity(spark, store), 5).collect()
    assert {(r.isbn, r.rank): (r.neighbor_isbn, r.sim) for r in after} == _rebuilt(spark, first + second)
    assert before and {(r.isbn, r.neighbor_isbn): r.sim_before for r in item_model.neighbour_changes(
        spark.createDataFrame([(i, j, s) for (i, j), s in before.items()], "i string, j string, sim double"),
        item_model.stored_similarity(spark, store), 5).collect()} == {
        (r.isbn, r.neighbor_isbn): before.get((r.isbn, r.neighbor_isbn)) for r in after}


def test_only_pairs_of_changed_users_are_written_again(spark, tmp_path):
    store = str(tmp_path / "model")
    item_model.update_item_model(store, spark.createDataFrame(_cells(1, range(30), 6), CELLS), "first")
    item_model.update_item_model(store, spark.createDataFrame([(500, "x", 1), (500, "y", 9)], CELLS), "second")
    last = [r for r in spark.read.parquet(f"{store}/rows").where("i = 'x' OR user_id = 500").select("part").distinct().collect()]
    assert len(last) == 1
    assert spark.read.parquet(f"{store}/rows").where(F.col("part") == last[0].part).count() == 3


def test_distinct_readers_of_every_range(spark, tmp_path):
    rng = random.Random(3)
    rows = [(int(rng.paretovariate(0.4)) % 50_000, f"b{k}", 5, 1 + k % 4 if k % 4 < 2 else 4) for k in range(40_000)]
    ratings = spark.createDataFrame(rows, CELLS + ", batch int")
    store = str(tmp_path / "summaries")
    assert reader_counts.store_summaries(ratings.where("batch < 4"), store, "a")
    assert reader_counts.store_summaries(ratings.where("batch = 4"), store, "b")
    assert not reader_counts.store_summaries(ratings, store, "b")
    found = reader_counts.readers_by_range(spark, store, 5).collect()
    assert len(found) == 15
    for r in found:
        inside = [row for row in rows if r.first_batch <= row[3] <= r.last_batch]
        assert r.n_ratings == len(inside)
        readers = len({row[0] for row in inside})
        assert abs(r.n_readers - readers) <= 0.05 * readers
