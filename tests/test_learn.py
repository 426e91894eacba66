"""Models: folds, the tree, PCA and k-means, checked by their laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import learn

VEC = "profile_id bigint, label string, features array<double>"


def test_pca_worked_case(spark):
    df = spark.createDataFrame([(1, "f", [10.0, 1.0]), (2, "f", [12.0, 0.0]), (3, "m", [14.0, 1.0])], VEC)
    scores, variance = learn.pca_project(df, 2)
    pc1 = [r.pc1 for r in scores.orderBy("profile_id").collect()]
    sign = 1 if pc1[-1] > 0 else -1
    assert [sign * v for v in pc1] == pytest.approx([-2.0, 0.0, 2.0], abs=1e-9)
    assert variance == pytest.approx([92.307692, 7.692308], abs=1e-5)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 5)) @ rng.normal(size=(5, 5))
    df = spark.createDataFrame([(i, "f", [float(v) for v in row]) for i, row in enumerate(x)], VEC)
    scores, variance = learn.pca_project(df, 2)
    got = np.array([[r.pc1, r.pc2] for r in scores.orderBy("profile_id").collect()])
    c = x - x.mean(axis=0)
    _, s, vt = np.linalg.svd(c, full_matrices=False)
    want = c @ vt[:2].T
    for j in range(2):
        assert np.allclose(np.abs(got[:, j]), np.abs(want[:, j]), atol=1e-8)
    assert np.allclose(got.mean(axis=0), 0, atol=1e-9)
    assert variance == pytest.approx(list(100 * s[:2] ** 2 / (s ** 2).sum()), abs=1e-6)


def test_kmeans_points_sit_in_nearest_centre(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[0, 0], [5, 5], [0, 6]])
    pts = np.vstack([c + rng.normal(scale=0.8, size=(30, 2)) for c in centres] + [np.zeros((5, 2))])
    df = spark.createDataFrame([(i, "f", [float(a), float(b)]) for i, (a, b) in enumerate(pts)], VEC)
    for k in (2, 3, 4):
        lab = {r.profile_id: r.cluster for r in learn.kmeans_assign(df, k).collect()}
        groups = {c: pts[[i for i in lab if lab[i] == c]] for c in set(lab.values())}
        assert len(groups) == k
        means = {c: g.mean(axis=0) for c, g in groups.items()}
        for i, c in lab.items():
            d = {cc: np.sum((pts[i] - m) ** 2) for cc, m in means.items()}
            assert d[c] <= min(d.values()) + 1e-9


def test_folds_are_stable(spark):
    docs = spark.createDataFrame([(i,) for i in range(500)], "profile_id bigint")
    a = learn.repeated_folds(docs, 10, 3, 0)
    b = learn.repeated_folds(docs.repartition(7), 10, 3, 0)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sizes = [r["count"] for r in a.where("repeat = 1").groupBy("fold").count().collect()]
    assert len(sizes) == 10 and min(sizes) > 25
    assert a.where(F.col("profile_id") == 5).where("repeat = 1").first().fold == \
        int(__import__("hashlib").md5(b"0:1:5").hexdigest()[:8], 16) % 10


def test_tree_finds_planted_term(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(120):
        label = "m" if i % 2 else "f"
        planted = 0.5 if label == "m" else 0.0
        rows.append((i, label, [planted, float(rng.random()), float(rng.random())]))
    feats = spark.createDataFrame(rows, VEC)
    folds = learn.repeated_folds(feats.select("profile_id"), 3, 1, 0)
    cv = learn.cross_validate_tree(feats, folds, grid=(0.0, 0.01))
    imp = cv.model.featureImportances
    assert imp[0] > 0.9
    acc = cv.held_out.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert acc == 1.0
    conf = {(r.predicted, r.actual): r.share for r in learn.confusion_matrix(cv.held_out).collect()}
    assert sum(conf.values()) == pytest.approx(100.0) and conf[("f", "m")] == 0


def test_cut_back_tree_equals_tree_grown_with_higher_gain(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(300):
        x = rng.random(4)
        label = "m" if (x[0] > 0.5) ^ (rng.random() < 0.2) or x[1] > 0.9 else "f"
        rows.append((i, label, [float(v) for v in x]))
    feats = spark.createDataFrame(rows, VEC)
    data = learn.with_vector(feats).withColumn("_y", (F.col("label") == "m").cast("double"))
    model = learn._tree(0.0, 30, 7).fit(data)
    gains = (0.0, 0.005, 0.02, 0.1)
    table = spark.createDataFrame([(float(leaf), g, p) for leaf, g, p in
                                   learn.leaf_predictions(learn._tree_nodes(model), gains)],
                                  "_leaf double, setting double, _q double")
    leaves = model.setLeafCol("_leaf").transform(data).select("profile_id", "_leaf", F.col("_p").alias("_own"))
    cut = leaves.join(table, "_leaf")
    # Leaf numbering agrees with the model: uncut, every row keeps the model's prediction.
    assert cut.where((F.col("setting") == 0.0) & (F.col("_own") != F.col("_q"))).count() == 0
    for gain in gains[1:]:
        grown = learn._tree(gain, 30, 7).fit(data).transform(data).select("profile_id", "_p")
        joined = grown.join(cut.where(F.col("setting") == gain), "profile_id")
        assert joined.count() == 300
        assert joined.where(F.col("_p") != F.col("_q")).count() == 0


def test_classifier_beats_the_majority_on_held_out_rows(spark, small, tmp_path):
    from quarry.plans import essays
    conf = essays.essay_sex_classifier_cv(spark, small, out_dir=str(tmp_path / "run")).collect()
    profiles = spark.read.parquet(f"{small}/profiles.parquet")
    labelled = profiles.where(F.col("sex").isin("f", "m"))
    majority = labelled.groupBy("sex").count().agg(F.max("count")).first()[0] / labelled.count()
    assert sum(r.share for r in conf) == pytest.approx(100.0)
    accuracy = conf[0].accuracy
    assert all(r.accuracy == accuracy for r in conf)
    assert accuracy >= majority - 0.01
    correct = sum(r.share for r in conf if r.predicted == r.actual)
    assert correct == pytest.approx(100.0 * accuracy)


def test_kmeans_stops_although_the_order_of_addition_moves_centres(spark, monkeypatch):
    rng = np.random.default_rng(7)
    x = rng.random((1000, 3)) / 50
    shuffled = [x[rng.permutation(len(x))].mean(axis=0) for _ in range(20)]
    rounding = max(np.linalg.norm(a - b) for a in shuffled for b in shuffled)
    asked = []

    class Recorded(learn.KMeans):
        def fit(self, *args):
            asked.append(self.getTol())
            return super().fit(*args)

    monkeypatch.setattr(learn, "KMeans", Recorded)
    df = spark.createDataFrame([(i, "f", row.tolist()) for i, row in enumerate(x)], VEC)
    assert learn.kmeans_assign(df, 2).count() == len(x)
    assert asked and all(rounding < tol < 1e-6 * x.max() / len(x) for tol in asked)


def test_tree_histograms_do_not_multiply_with_the_rows(spark, monkeypatch):
    asked = []
    repartition = type(spark.range(1)).repartition
    monkeypatch.setattr(type(spark.range(1)), "repartition", lambda df, n, *by: asked.append(n) or repartition(df, n, *by))
    df = spark.createDataFrame([(i, "fm"[i % 2], [float(i % 2), float(i % 7)]) for i in range(200)], VEC)
    cv = learn.cross_validate_tree(df, learn.repeated_folds(df, 2, 1), rows_per_partition=2)
    assert max(cv.scores)[1] == 1.0
    assert asked and max(asked) <= learn.MOST_PARTITIONS


def test_a_tree_grows_from_few_partitions():
    assert [learn.tree_partitions(rows) for rows in (0, 60_000, 600_000, 3_600_000, 10 ** 9)] == [4, 4, 4, 7, 16]


def test_fewer_fits_run_at_once_on_large_tables():
    assert [learn.fits_at_once(rows, 8) for rows in (0, 60_000, 1_000_000, 100_000_000)] == [8, 8, 5, 2]
    assert learn.fits_at_once(10, 1) == learn.fits_at_once(100_000_000, 1) == 1


def test_kmeans_leaves_no_table_cached_for_its_passes(spark, monkeypatch):
    points = spark.createDataFrame([(i, [float(i % 2), i / 100]) for i in range(20)], "profile_id long, features array<double>")
    fit, cached = learn.KMeans.fit, []
    monkeypatch.setattr(learn.KMeans, "fit", lambda self, data: cached.append(data.is_cached) or fit(self, data))
    found = {r.profile_id: r.cluster for r in learn.kmeans_assign(points, 2).collect()}
    assert cached == [False, False]
    assert len({found[i] for i in range(0, 20, 2)}) == len({found[i] for i in range(1, 20, 2)}) == 1 and found[0] != found[1]


def test_cross_validation_keeps_each_vector_once(spark, monkeypatch):
    rows = [(i, "fm"[i % 2], [float(i % 2), float(i % 5)]) for i in range(60)]
    # Profile 0 is there twice, so each of its rows meets its folds twice.
    features = spark.createDataFrame(rows + rows[:1], "profile_id long, label string, features array<double>")
    folds = learn.repeated_folds(features, 3, 2)
    persisted, persist = [], type(features).persist
    monkeypatch.setattr(type(features), "persist", lambda self, *a: persisted.append(self) or persist(self, *a))
    held = learn.cross_validate_tree(features, folds).held_out.where("setting = 0")
    assert [df.count() for df in persisted if "vec" in df.columns] == [61]
    assert held.count() == 2 * (59 + 4)
