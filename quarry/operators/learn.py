"""Learning on document vectors: folds, a cross-validated tree, PCA and k-means.

Models are MLlib estimators fitted on DataFrames; the data stays distributed
and only model parameters (a tree, a covariance matrix over the vocabulary,
k centres) reach the driver. Cross-validation fits run concurrently from a
thread pool on one cached feature table, since MLlib's ``CrossValidator``
neither repeats folds nor returns held-out predictions.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import key_bucket

# Complexity settings tried for the tree: the minimum information gain of a split.
TREE_GRID = (0.0, 0.002, 0.01)


def repeated_folds(docs: DataFrame, k: int = 10, repeats: int = 3, seed: int = 0,
                   key: str = "profile_id") -> DataFrame:
    """``(key, repeat, fold)``: ``fold = h(seed:repeat:key) mod k`` for each repeat 1..repeats."""
    rep = docs.select(key, F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("repeat"))
    return rep.select(key, F.col("repeat").cast("int"),
                      key_bucket(k, F.lit(str(seed)), "repeat", key).alias("fold"))


def with_vector(df: DataFrame, array_col: str = "features", out: str = "vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(array_col)))


@dataclass
class TreeCV:
    """Outcome of :func:`cross_validate_tree`."""

    held_out: DataFrame          # (profile_id, repeat, fold, setting, label, predicted)
    scores: list[tuple[float, float]]  # (setting, mean held-out accuracy)
    best: float
    model: DecisionTreeClassificationModel | None


# Each leaf holds this share of the rows at least, so a tree has 2,000 leaves at most however many rows there are.
SMALLEST_LEAF = 0.0005

# For every node of a tree, each partition sends a histogram of all terms, whatever number of rows it has. So a tree grows
# from few partitions, as large as a task can hold; several trees grow at once, which keeps the cores busy.
ROWS_PER_PARTITION = 1_000_000
MOST_PARTITIONS = 16

# Every running fit holds its own copy of the rows in memory. On larger tables fewer fits run side by side, or the copies
# would push each other to disk.
ROWS_AT_ONCE = 5_000_000


def fits_at_once(rows: int, parallelism: int) -> int:
    """How many fits on ``rows`` rows run side by side: ``parallelism`` at most, and two on tables of any size."""
    return min(parallelism, max(2, ROWS_AT_ONCE // max(rows, 1)))


def tree_partitions(rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """How many partitions a tree on ``rows`` rows grows from: four on most tables."""
    return min(4 + rows // rows_per_partition, MOST_PARTITIONS)


def _tree(setting: float, max_depth: int, min_instances: int) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol="vec", labelCol="_y", predictionCol="_p",
                                  impurity="gini", maxDepth=max_depth, minInstancesPerNode=min_instances,
                                  minWeightFractionPerNode=SMALLEST_LEAF, minInfoGain=setting, seed=0)


def _tree_nodes(model: DecisionTreeClassificationModel):
    """The fitted tree as nested tuples: ``("leaf", prediction)`` or
    ``("split", feature, threshold, gain, prediction, left, right)``."""
    def walk(node):
        if node.getClass().getSimpleName() != "InternalNode":
            return ("leaf", float(node.prediction()))
        split = node.split()
        return ("split", int(split.featureIndex()), float(split.threshold()), float(node.gain()),
                float(node.prediction()), walk(node.leftChild()), walk(node.rightChild()))
    return walk(model._java_obj.rootNode())


def leaf_predictions(tree, grid) -> list[tuple[int, float, float]]:
    """``(leaf, setting, prediction)`` for every leaf of a fitted tree and setting.

    Leaves are numbered left to right, the numbering of the model's leaf
    column. Under setting g every split whose gain is below g becomes a leaf,
    so a row that reaches ``leaf`` is predicted by the first node on its path
    from the root that is cut off, or by the leaf itself.

    A tree grown with a minimum gain g is exactly the tree grown with a lower
    minimum, cut back at the nodes whose best split gains less than g: the
    setting only decides whether a node's best split is accepted, never which
    split is best. So one fit per fold serves every setting of the grid, and
    the table is as large as the model itself.
    """
    rows = []

    def walk(node, cut):
        if node[0] == "leaf":
            leaf = len(rows) // len(grid)
            rows.extend((leaf, float(g), cut[g] if cut[g] is not None else node[1]) for g in grid)
            return
        _, _, _, gain, prediction, left, right = node
        below = {g: cut[g] if cut[g] is not None else (prediction if gain < g else None) for g in grid}
        walk(left, below)
        walk(right, below)

    walk(tree, {g: None for g in grid})
    return rows


def cross_validate_tree(features: DataFrame, folds: DataFrame, classes: tuple[str, ...] = ("f", "m"),
                        grid=TREE_GRID, max_depth: int = 30, min_instances: int = 7,
                        parallelism: int = 8, rows_per_partition: int = ROWS_PER_PARTITION,
                        fold_vectors: Callable[[DataFrame, int, int], DataFrame] | None = None) -> TreeCV:
    """Repeated k-fold cross-validation of a Gini classification tree.

    Every (repeat, fold) trains on the other folds and predicts the held-out
    fold for each complexity setting; the setting with the best mean held-out
    accuracy (ties to the simpler tree, i.e. the larger gain) is refitted on
    all rows. Only rows whose label is one of ``classes`` take part.

    Held-out rows are scored once per fold by the fitted model, which adds the
    leaf each row reaches; a join with the fold's small ``(leaf, setting)``
    table then gives the prediction under every setting.

    ``fold_vectors(rows, repeat, fold)`` may replace the column ``vec`` by
    vectors of that fold alone; then no tree is refitted on all rows.
    """
    spark = features.sparkSession
    label_map = spark.createDataFrame([(c, float(i)) for i, c in enumerate(classes)], "label string, _y double")
    data = with_vector(features.join(F.broadcast(label_map), "label")).select("profile_id", "label", "_y", "vec")
    # MLlib chooses split candidates from samples of each partition. Partitions
    # by key, their number set by the rows alone, give the same tree on any cluster.
    rows = data.count()
    parts = tree_partitions(rows, rows_per_partition)
    # A row carries its folds of all repeats, so its vector is kept once and not once for each repeat.
    listed = folds.groupBy("profile_id").agg(F.collect_list(F.struct("repeat", "fold")).alias("_folds"))
    data = data.join(listed, "profile_id", "left").repartition(parts, "profile_id").persist()
    assigned = data.select("profile_id", "label", "_y", "vec", F.explode("_folds").alias("_f")).select("*", "_f.*").drop("_f")
    plan = [tuple(r) for r in assigned.select("repeat", "fold").distinct().orderBy("repeat", "fold").collect()]
    lowest = min(grid)
    names = F.array(*[F.lit(c) for c in classes])
    leaf_schema = "repeat int, fold int, _leaf double, setting double, _pred double"

    def run(job):
        r, f = job
        part = assigned.where(F.col("repeat") == r)
        if fold_vectors:
            part = fold_vectors(part, r, f)
        model = _tree(lowest, max_depth, min_instances).fit(part.where(F.col("fold") != f))
        table = [(r, f, float(leaf), g, p) for leaf, g, p in leaf_predictions(_tree_nodes(model), grid)]
        held = (model.setLeafCol("_leaf").transform(part.where(F.col("fold") == f))
                .select("profile_id", "repeat", "fold", "label", "_leaf"))
        return held, table

    with ThreadPoolExecutor(max_workers=fits_at_once(rows, parallelism)) as pool:
        results = list(pool.map(run, plan))
    scored = results[0][0]
    for held, _ in results[1:]:
        scored = scored.unionByName(held)
    # One row per leaf, setting and fold: bounded, because the leaves of a tree are.
    leaf_rows = pd.DataFrame([row for _, table in results for row in table],
                             columns=["repeat", "fold", "_leaf", "setting", "_pred"])
    leaves = spark.createDataFrame(leaf_rows.astype({"repeat": "int32", "fold": "int32"}), leaf_schema)
    held = (scored.join(F.broadcast(leaves), ["repeat", "fold", "_leaf"])
            .select("profile_id", "repeat", "fold", "setting", "label",
                    F.element_at(names, F.col("_pred").cast("int") + 1).alias("predicted"))
            .persist())
    acc = (held.groupBy("setting", "repeat", "fold")
           .agg(F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("a"))
           .groupBy("setting").agg(F.avg("a").alias("acc")).collect())
    scores = sorted((float(r["setting"]), float(r["acc"])) for r in acc)
    best = max(scores, key=lambda t: (t[1], t[0]))[0]
    model = None if fold_vectors else _tree(best, max_depth, min_instances).fit(data)
    # ``held`` is materialised by the scores above, so its inputs can go.
    data.unpersist()
    return TreeCV(held, scores, best, model)


def fold_accuracy(held_out: DataFrame) -> DataFrame:
    """``(repeat, fold, accuracy)``: the share of right predictions in each held-out fold."""
    return held_out.groupBy("repeat", "fold").agg(
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"))


def confusion_matrix(held_out: DataFrame, classes: tuple[str, ...] = ("f", "m")) -> DataFrame:
    """``(predicted, actual, share, accuracy)`` in percent of all held-out predictions."""
    spark = held_out.sparkSession
    cells = spark.createDataFrame([(p, a) for p in classes for a in classes], "predicted string, actual string")
    counts = held_out.groupBy("predicted", F.col("label").alias("actual")).agg(F.count(F.lit(1)).alias("n"))
    total, correct = held_out.agg(F.count(F.lit(1)),
                                  F.count(F.when(F.col("predicted") == F.col("label"), 1))).first()
    accuracy = correct / total if total else None
    return (cells.join(counts, ["predicted", "actual"], "left")
            .select("predicted", "actual",
                    (F.coalesce("n", F.lit(0)) * 100.0 / F.lit(total or None)).alias("share"),
                    F.lit(accuracy).cast("double").alias("accuracy")))


def important_terms(model: DecisionTreeClassificationModel, vocab: DataFrame) -> DataFrame:
    """``(term, index, importance)`` of every term the tree uses (importance > 0)."""
    imp = model.featureImportances
    rows = [(int(i), float(v)) for i, v in zip(imp.indices, imp.values) if v > 0]
    spark = vocab.sparkSession
    used = spark.createDataFrame(rows, "index int, importance double")
    return vocab.select("term", "index").join(used, "index").select("term", "index", "importance")


def pca_project(vectors: DataFrame, k: int = 2) -> tuple[DataFrame, list[float]]:
    """Scores on the first ``k`` principal components of the centred (unscaled) vectors.

    Returns ``(profile_id, pc1..pck)`` and each component's percent of the
    total variance. The covariance matrix is vocabulary-by-vocabulary, so only
    it, never the documents, is gathered.
    """
    data = with_vector(vectors)
    centred = StandardScaler(inputCol="vec", outputCol="_c", withMean=True, withStd=False).fit(data).transform(data)
    model = PCA(k=k, inputCol="_c", outputCol="_pc").fit(centred)
    arr = vector_to_array(F.col("_pc"))
    scores = model.transform(centred).select("profile_id", *[arr[i].alias(f"pc{i + 1}") for i in range(k)])
    return scores, [100.0 * float(v) for v in model.explainedVariance]


# A centre that moves by less than this share of the largest component stands still. The order in which a cluster's
# members are added up differs from pass to pass and moves a centre by less, any member that changes sides by more.
STANDSTILL = 1e-12


def kmeans_assign(vectors: DataFrame, k: int, seed: int = 1, restarts: int = 2,
                  max_iter: int = 3000) -> DataFrame:
    """``(profile_id, k, cluster)`` from k-means on the full vectors.

    Runs until no point changes its cluster, so each ends in the cluster whose
    centre - the mean of its members - is nearest; the best of
    ``restarts`` k-means|| initialisations by within-cluster sum of squares
    is kept.
    """
    return kmeans_sweep(vectors, (k,), seed, restarts, max_iter)


def kmeans_sweep(vectors: DataFrame, ks, seed: int = 1, restarts: int = 2, max_iter: int = 3000,
                 parallelism: int = 8) -> DataFrame:
    """:func:`kmeans_assign` for every k in ``ks``, in one table.

    The fits are independent Spark jobs, so they run concurrently; each k keeps
    its best restart. ``vectors`` is read once by every fit, so pass a stored
    table.
    """
    # Not persisted here: a fit then keeps the vectors as it needs them, instead of decoding a cached table in every pass.
    data = with_vector(vectors).select("profile_id", "vec")
    rows, largest = vectors.agg(F.count(F.lit(1)), F.max(F.array_max(F.transform("features", F.abs)))).first()
    tolerance = STANDSTILL * (largest or 0.0)

    def fit(job):
        k, r = job
        model = KMeans(k=k, seed=seed + r, maxIter=max_iter, tol=tolerance, featuresCol="vec",
                       predictionCol="cluster").fit(data)
        if model.summary.numIter >= max_iter:
            raise RuntimeError(f"k-means with k = {k} has not converged in {max_iter} iterations; raise max_iter")
        return k, r, model.summary.trainingCost, model

    jobs = [(k, r) for k in ks for r in range(restarts)]
    with ThreadPoolExecutor(max_workers=fits_at_once(rows, parallelism)) as pool:
        fitted = list(pool.map(fit, jobs))
    best = {}
    for k, r, cost, model in fitted:
        if k not in best or cost < best[k][0]:
            best[k] = (cost, model)
    parts = [best[k][1].transform(data).select("profile_id", F.lit(k).alias("k"),
                                               F.col("cluster").cast("int"))
             for k in ks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
