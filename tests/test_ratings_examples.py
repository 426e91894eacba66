"""Small hand-built cases for the rating operators, with awkward rows on purpose."""

import math

import pytest

from quarry.operators import ratings as ops
from quarry.operators import recommend as cf

RATING = "user_id bigint, isbn string, book_rating int"


def test_valid_ratings_bounds_and_keys(spark):
    rows = [(1, "012X", r) for r in (0, 1, 10, 11, None)] + \
           [(2, k, 5) for k in ("01-2", "", "012\n", " 012", "abc9", None)]
    got = sorted((r.user_id, r.isbn, r.book_rating)
                 for r in ops.valid_ratings(spark.createDataFrame(rows, RATING)).collect())
    assert got == [(1, "012X", 1), (1, "012X", 10), (2, "abc9", 5)]
    reasons = {r.reason for r in ops.rejected_ratings(spark.createDataFrame(rows, RATING)).collect()}
    assert reasons == {"rating_out_of_range", "rating_null", "malformed_isbn"}


def test_frequency_histogram(spark):
    df = spark.createDataFrame([(1, k, 1) for k in "aabbc"], RATING)
    got = sorted(tuple(r) for r in ops.frequency_histogram(df, "isbn").collect())
    assert got == [(1, 1), (2, 2)]


def test_support_band_is_strict(spark):
    rows = [(u, f"i{j}", 5) for u, n in ((1, 30), (2, 31), (3, 299), (4, 300)) for j in range(n)]
    got = sorted(r.user_id for r in ops.keys_by_support(spark.createDataFrame(rows, RATING),
                                                        "user_id", 30, 300).collect())
    assert got == [2, 3]


def test_dedupe_keeps_smallest_isbn_and_drops_incomplete(spark):
    books = spark.createDataFrame(
        [("2", "T", "A", 2000, "P"), ("1", "T", "A", 2000, "P"), ("3", "T", None, 2000, "P"),
         ("4", "t", "A", 2000, "P")],
        "isbn string, book_title string, book_author string, year_of_publication int, publisher string")
    got = sorted((r.isbn, r.n_editions) for r in ops.dedupe_items(books).collect())
    assert got == [("1", 2), ("4", 1)]
    ratings = spark.createDataFrame([(9, "1", 5), (9, "2", 6), (9, "3", 7)], RATING)
    kept = ops.enforce_references(ratings, spark.createDataFrame([(9,)], "user_id bigint"),
                                  ops.dedupe_items(books))
    assert [r.isbn for r in kept.collect()] == ["1"]


def test_top_rated_skips_uncatalogued(spark):
    ratings = spark.createDataFrame([(1, "zz", 5)] * 5 + [(1, "a", 0), (2, "a", None), (3, "b", 7)], RATING)
    books = spark.createDataFrame([("a", "Alpha"), ("b", None)], "isbn string, book_title string")
    got = [(r.rank, r.isbn, r.book_title, r.n) for r in ops.top_rated_items(ratings, books).collect()]
    assert sorted(got) == [(1, "a", "Alpha", 1), (2, "b", None, 1)]
    hist = dict(tuple(r) for r in ops.frequency_histogram(ratings, "isbn").collect())
    assert hist == {5: 1, 2: 1, 1: 1}


def test_histogram_bins(spark):
    df = spark.createDataFrame([(x,) for x in (0.0, 1.0, 1.5, 3.5)], "rmse double")
    got = sorted(tuple(r) for r in cf.histogram(df, "rmse").collect())
    assert got == [(0.5, 2), (1.5, 1), (2.5, 0), (3.5, 1)]
    empty = spark.createDataFrame([], "rmse double")
    assert cf.histogram(empty, "rmse").count() == 0


def test_compare_histograms_pads_with_null(spark):
    a = spark.createDataFrame([(0.5,), (2.5,)], "rmse double")
    b = spark.createDataFrame([(0.2,)], "rmse double")
    got = sorted(tuple(r) for r in cf.compare_histograms(a, b, "rmse", "ubcf", "ibcf").collect())
    assert got == [(0.5, 1, 1), (1.5, 0, None), (2.5, 1, None)]


# Four users and four books: u1-u3 train, t (4) tests with C hidden.
CELLS = [(1, "A", 8, "train"), (1, "B", 4, "train"), (1, "C", 9, "train"),
         (2, "A", 9, "train"), (2, "B", 6, "train"), (2, "C", 3, "train"),
         (3, "A", 2, "train"), (3, "B", 8, "train"), (3, "D", 5, "train"),
         (4, "A", 9, "known"), (4, "B", 5, "known"), (4, "C", 8, "unknown")]


@pytest.fixture
def parts(spark):
    split = spark.createDataFrame(CELLS, "user_id bigint, isbn string, rating int, role string")
    centered = cf.center_ratings(split)
    train = centered.where("role = 'train'")
    known = centered.where("role = 'known'")
    return split, train, known, cf.user_means(known), split.where("role = 'unknown'")


def _pred(df):
    return {r.isbn: r.prediction for r in df.collect()}


def test_user_similarity(parts):
    _, train, known, _, _ = parts
    sims = {r.neighbor_id: (r.cosine, r.sim) for r in cf.user_similarity(known, train).collect()}
    assert sims[1] == pytest.approx((0.894427, 0.947214), abs=1e-6)
    assert sims[2] == pytest.approx((0.707107, 0.853553), abs=1e-6)
    assert sims[3] == pytest.approx((-1.0, 0.0), abs=1e-9)


def test_user_similarity_minimums(parts):
    _, train, known, _, _ = parts
    # Every neighbour shares A and B with the test user and rated one book besides.
    def neighbours(**kw):
        return sorted(r.neighbor_id for r in cf.user_similarity(known, train, **kw).collect())
    assert neighbours(min_matching=2, min_predictive=1) == [1, 2, 3]
    assert neighbours(min_matching=3) == []
    assert neighbours(min_predictive=2) == []


def test_ubcf_predictions(parts):
    _, train, known, means, _ = parts
    sim = cf.user_similarity(known, train)
    two = _pred(cf.ubcf_predict(cf.user_neighbors(sim, 2), train, known, means))
    assert two == pytest.approx({"C": 6.5})
    three = _pred(cf.ubcf_predict(cf.user_neighbors(sim, 3), train, known, means))
    assert three == pytest.approx({"C": 6.5, "D": 7.0})
    weighted = _pred(cf.ubcf_predict(cf.user_neighbors(sim, 2), train, known, means, weighted=True))
    assert weighted == pytest.approx({"C": 6.630028}, abs=1e-6)


def test_ibcf_predictions(parts):
    _, train, known, means, _ = parts
    items = cf.item_similarity(train)
    sims = {(r.isbn, r.neighbor_isbn): r.sim for r in items.collect()}
    assert sims[("C", "A")] == pytest.approx(0.193030, abs=1e-6)
    assert sims[("C", "B")] == pytest.approx(0.222650, abs=1e-6)
    assert all("D" not in k for k in sims)
    assert _pred(cf.ibcf_predict(items, known, means)) == pytest.approx({"C": 6.857485}, abs=1e-6)


def test_top_n_and_errors(parts):
    _, train, known, means, unknown = parts
    sim = cf.user_similarity(known, train)
    pred3 = cf.ubcf_predict(cf.user_neighbors(sim, 3), train, known, means)
    ranked = [r.isbn for r in cf.recommend_top_n(pred3, known).orderBy("rank").collect()]
    assert ranked == ["D", "C"]
    pred2 = cf.ubcf_predict(cf.user_neighbors(sim, 2), train, known, means)
    row = cf.accuracy_overall(pred2, unknown, "ubcf").first()
    assert (row.n_hidden, row.n_scored, row.coverage) == (1, 1, 1.0)
    assert (row.rmse, row.mse, row.mae) == pytest.approx((1.5, 2.25, 1.5))
    matrix = {(r.isbn, r.source) for r in cf.prediction_matrix(known, pred3).collect()}
    assert matrix == {("A", "known"), ("B", "known"), ("C", "predicted"), ("D", "predicted")}


def test_split_hides_one_cell_per_test_user(spark):
    cells = [(u, f"b{i}", 5) for u in range(200) for i in range(1 + u % 4)]
    split = cf.split_ratings(spark.createDataFrame(cells, "user_id bigint, isbn string, rating int"))
    per_user = {}
    for r in split.collect():
        per_user.setdefault(r.user_id, []).append(r.role)
    test_users = [u for u, roles in per_user.items() if "train" not in roles]
    assert test_users and all(roles.count("unknown") == 1 for u, roles in per_user.items() if u in test_users)
    assert all(len(per_user[u]) >= 2 for u in test_users)
    assert not any("unknown" in roles and "train" in roles for roles in per_user.values())
    again = cf.split_ratings(spark.createDataFrame(cells, "user_id bigint, isbn string, rating int").repartition(7))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, split.collect()))


def test_merge_matrix(spark):
    schema = "user_id bigint, isbn string, rating int, n_rows bigint"
    stored = spark.createDataFrame([(1, "a", 5, 1), (1, "b", 9, 2)], schema)
    batch = spark.createDataFrame([(1, "a", 7, 1), (2, "a", 3, 1)], schema)
    got = sorted(tuple(r) for r in ops.merge_matrix(stored, batch).collect())
    assert got == [(1, "a", 7, 2), (1, "b", 9, 2), (2, "a", 3, 1)]
    assert not math.isnan(got[0][2])


def test_salted_join_equals_plain_join_on_a_hot_key(spark):
    from quarry.operators.skew import hot_keys, salted_join
    # One key holds most rows of both sides; a null key and a key on one side only are included.
    big_rows = [(1, i, float(i)) for i in range(400)] + [(2, 1000 + i, 1.0) for i in range(5)] + [(None, 7, 0.5)]
    small_rows = [(1, 10 + u, 2.0) for u in range(30)] + [(3, 99, 1.0), (None, 98, 1.0)]
    big = spark.createDataFrame(big_rows, "k int, b_id int, bv double")
    small = spark.createDataFrame(small_rows, "k int, s_id int, sv double")
    # 400 x 30 pairs in buckets of 1,000; never more buckets than rows.
    assert [tuple(r) for r in hot_keys(big, small, "k", 1000).collect()] == [(1, 12)]
    assert [tuple(r) for r in hot_keys(big, small, "k", 10).collect()] == [(1, 400)]
    salted = salted_join(big, small, "k", spread_by="b_id", bucket_pairs=1000)
    plain = big.join(small, "k")
    assert salted.count() == plain.count() == 400 * 30
    assert salted.select(*plain.columns).exceptAll(plain).count() == 0
    assert plain.exceptAll(salted.select(*plain.columns)).count() == 0
