"""User- and item-based collaborative filtering over a sparse rating matrix.

A rating matrix is a long table ``(user_id, isbn, rating)``; a missing cell is
a missing row, never a zero. With ``c(u, i) = rating(u, i) - mean(u)``:

* user-based (UBCF): cosine between a test user's known cells and a training
  user's cells over co-rated items; each test user keeps the ``nn`` most
  similar training users and predicts ``mean(u) + avg c(v, i)`` over the
  neighbours who rated ``i`` (or the similarity-weighted variant);
* item-based (IBCF): cosine between items over common training users, each
  item keeping its ``k`` most similar items, and
  ``mean(u) + sum s(i, j) c(u, j) / sum s(i, j)`` over the neighbours ``j`` of
  ``i`` that ``u`` rated.

Similarities are ``(1 + cosine) / 2``. All pair work is an equi-join on the
shared key followed by a grouped aggregate on the pair: there is no user-by-
item or user-by-user cross product, and work grows with the sum of squared key
degrees. Item pairs come from users, whose ratings the cleaning job bounds.
Nothing bounds the readers of a book or how often a user or book is someone's
neighbour, so the joins on those keys spread hot keys over several tasks.
Rankings round scores to 9 decimals and break ties by id, so results do not
depend on floating-point summation order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import key_bucket, key_hash
from quarry.operators.skew import salted_join

TRAIN, KNOWN, UNKNOWN = "train", "known", "unknown"


def _similarity_from_sums(dot: Column, norm_a: Column, norm_b: Column) -> tuple[Column, Column]:
    # Rounded, so that opposite users have a similarity of exactly 0 and not a sum's rounding error.
    denom = F.sqrt(norm_a * norm_b)
    cosine = F.when(denom > 0, F.round(dot / denom, 12))
    return cosine, (F.lit(1.0) + cosine) / 2


# ---------------------------------------------------------------- split

def split_ratings(matrix: DataFrame, k: int = 5, fold: int = 0, seed: int = 0,
                  min_cells: int = 2) -> DataFrame:
    """Assign every cell a role: train, known or unknown.

    A user's bucket is ``h(seed:user_id) mod k``. Users in bucket ``fold`` with
    at least ``min_cells`` cells are test users: their cell with the smallest
    ``h(seed:user_id:isbn)`` (ties to the smaller isbn) is hidden (unknown), the
    rest are known. Everyone else's cells are train. Per-user facts come from a
    grouped aggregate joined back on the user, so no user's cells have to fit
    in one window partition.
    """
    cells = matrix.select("user_id", "isbn", "rating",
                          key_hash(F.lit(str(seed)), "user_id", "isbn").alias("_h"))
    per_user = (cells.groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct("_h", "isbn")).alias("_first"))
                .withColumn("_test", (F.col("_n") >= min_cells)
                            & (key_bucket(k, F.lit(str(seed)), "user_id") == fold)))
    joined = cells.join(per_user, "user_id")
    role = (F.when(~F.col("_test"), F.lit(TRAIN))
            .when(F.col("isbn") == F.col("_first.isbn"), F.lit(UNKNOWN))
            .otherwise(F.lit(KNOWN)))
    return joined.select("user_id", "isbn", F.col("rating").cast("int"), role.alias("role"))


def center_ratings(split: DataFrame) -> DataFrame:
    """Train and known cells with the user's mean over those cells and the centred rating.

    Unknown cells are left out and feed no mean. A centred 0 is a real value.
    """
    seen = split.where(F.col("role") != UNKNOWN)
    means = seen.groupBy("user_id").agg(F.avg("rating").alias("mean"))
    return (seen.join(means, "user_id")
            .select("user_id", "isbn", "rating", "mean",
                    (F.col("rating") - F.col("mean")).alias("centered"), "role"))


def user_means(centered: DataFrame) -> DataFrame:
    return centered.groupBy("user_id").agg(F.first("mean").alias("mean"))


# ---------------------------------------------------------------- neighbours

def top_k(pairs: DataFrame, src: str, dst: str, score: str, k: int) -> DataFrame:
    """The ``k`` best ``dst`` per ``src`` by score rounded to 9 decimals, then ``dst``.

    Planned as a per-group limit, which keeps at most ``k`` rows per group on
    each side of the shuffle. Null scores never rank.
    """
    w = Window.partitionBy(src).orderBy(F.desc(F.round(score, 9)), F.asc(dst))
    return (pairs.where(F.col(score).isNotNull())
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def user_similarity(query: DataFrame, train: DataFrame, exclude_self: bool = False,
                    min_matching: int = 0, min_predictive: int = 0) -> DataFrame:
    """Cosine over co-rated items between query users and training users.

    ``query`` and ``train`` are centred cells ``(user_id, isbn, centered)``.
    Norms use the co-rated cells only; a zero denominator gives no row.
    Pairs with fewer than ``min_matching`` co-rated items, or whose neighbour
    rated fewer than ``min_predictive`` items outside them, are dropped.
    Returns ``(user_id, neighbor_id, n_common, cosine, sim)``.
    """
    q = query.select("user_id", "isbn", F.col("centered").alias("cu"))
    t = train.select(F.col("user_id").alias("neighbor_id"), "isbn", F.col("centered").alias("cv"))
    # A popular book pairs each of its test raters with each of its training
    # raters; its training rows are spread over several tasks.
    pairs = salted_join(t, q, "isbn", spread_by="neighbor_id")
    if exclude_self:
        pairs = pairs.where(F.col("user_id") != F.col("neighbor_id"))
    sums = pairs.groupBy("user_id", "neighbor_id").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.sum(F.col("cu") * F.col("cv")).alias("_dot"),
        F.sum(F.col("cu") * F.col("cu")).alias("_nu"),
        F.sum(F.col("cv") * F.col("cv")).alias("_nv"))
    if min_matching > 0:
        sums = sums.where(F.col("n_common") >= min_matching)
    if min_predictive > 0:
        rated = t.groupBy("neighbor_id").agg(F.count(F.lit(1)).alias("_n_rated"))
        sums = (sums.join(rated, "neighbor_id")
                .where(F.col("_n_rated") - F.col("n_common") >= min_predictive))
    cosine, sim = _similarity_from_sums(F.col("_dot"), F.col("_nu"), F.col("_nv"))
    return (sums.select("user_id", "neighbor_id", F.col("n_common").cast("bigint"),
                        cosine.alias("cosine"), sim.alias("sim"))
            .where(F.col("cosine").isNotNull()))


def user_neighbors(similarity: DataFrame, nn: int = 25) -> DataFrame:
    """The ``nn`` most similar training users per query user; negative cosines are kept."""
    return (top_k(similarity, "user_id", "neighbor_id", "sim", nn)
            .select("user_id", "rank", "neighbor_id", "sim"))


def item_pair_sums(train: DataFrame) -> DataFrame:
    """``(i, j, _dot, _ni, _nj)``: what the common users of each item pair add to its cosine.

    Each unordered pair is computed once (``i < j``) from a self-join on the user.
    """
    a = train.select("user_id", F.col("isbn").alias("i"), F.col("centered").alias("ci"))
    b = train.select("user_id", F.col("isbn").alias("j"), F.col("centered").alias("cj"))
    return (a.join(b, "user_id").where(F.col("i") < F.col("j"))
            .groupBy("i", "j").agg(F.sum(F.col("ci") * F.col("cj")).alias("_dot"),
                                   F.sum(F.col("ci") * F.col("ci")).alias("_ni"),
                                   F.sum(F.col("cj") * F.col("cj")).alias("_nj")))


def mirrored_similarity(sums: DataFrame) -> DataFrame:
    """``(i, j, sim)`` in both directions for item pairs given by their sums; a zero denominator gives no row."""
    _, sim = _similarity_from_sums(F.col("_dot"), F.col("_ni"), F.col("_nj"))
    half = sums.select("i", "j", sim.alias("sim")).where(F.col("sim").isNotNull())
    return half.unionByName(half.select(F.col("j").alias("i"), F.col("i").alias("j"), "sim"))


def item_similarity(train: DataFrame, k: int = 30) -> DataFrame:
    """Item-item cosine on centred training cells, ``k`` neighbours per item."""
    return nearest_items(mirrored_similarity(item_pair_sums(train)), k)


def nearest_items(similarity: DataFrame, k: int = 30) -> DataFrame:
    """``(isbn, rank, neighbor_isbn, sim)``: the ``k`` most similar items of each."""
    return (top_k(similarity, "i", "j", "sim", k)
            .select(F.col("i").alias("isbn"), "rank", F.col("j").alias("neighbor_isbn"), "sim"))


# ---------------------------------------------------------------- predictions

def _unseen(cells: DataFrame, known: DataFrame) -> DataFrame:
    """Drop (user_id, isbn) cells that the user already has a known rating for."""
    return cells.join(known.select("user_id", "isbn"), ["user_id", "isbn"], "left_anti")


def ubcf_predict(neighbors: DataFrame, train: DataFrame, known: DataFrame,
                 means: DataFrame, weighted: bool = False, wanted: DataFrame | None = None) -> DataFrame:
    """User-based predictions for the query users of ``neighbors``.

    Unweighted: ``mean(u) + avg c(v, i)`` over the neighbours v who rated i,
    with ``n_neighbors`` counting them. Weighted: ``mean(u) + sum s c / sum s``,
    no row when ``sum s`` is 0. Items the user has a known cell for are not
    predicted. Predictions are not clamped to the rating scale. ``neighbors`` is
    read more than once, so pass a stored table. With ``wanted``, only its cells
    ``(user_id, isbn)`` are predicted, from a few rows each.
    """
    nb = neighbors.select("user_id", "neighbor_id", "sim")
    rated = train.select(F.col("user_id").alias("neighbor_id"), "isbn", "centered")
    if wanted is None:
        contrib = salted_join(nb, rated, "neighbor_id", spread_by="user_id")
    else:
        contrib = nb.join(wanted.select("user_id", "isbn"), "user_id").join(rated, ["neighbor_id", "isbn"])
    grouped = contrib.groupBy("user_id", "isbn").agg(
        F.avg("centered").alias("_avg"),
        F.count(F.lit(1)).alias("n_neighbors"),
        F.sum(F.col("sim") * F.col("centered")).alias("_ws"),
        F.sum("sim").alias("_w"))
    out = _unseen(grouped, known).join(means, "user_id")
    if weighted:
        return (out.where(F.abs("_w") > 1e-9)
                .select("user_id", "isbn", (F.col("mean") + F.col("_ws") / F.col("_w")).alias("prediction")))
    return out.select("user_id", "isbn", (F.col("mean") + F.col("_avg")).alias("prediction"),
                      F.col("n_neighbors").cast("bigint"))


def ibcf_scores(item_neighbors: DataFrame, known: DataFrame, means: DataFrame,
                wanted: DataFrame | None = None, best: int | None = None) -> DataFrame:
    """Item-based predictions ``(user_id, isbn, prediction, support)`` from each query user's known cells.

    ``mean(u) + sum s(i, j) c(u, j) / sum s(i, j)`` over neighbours j of i with
    a known cell of u; ``support`` is the weight sum, and there is no row where
    it is 0. ``item_neighbors`` is read more than once, so pass a stored table.
    With ``wanted``, only its cells ``(user_id, isbn)`` are predicted. With
    ``best``, at least the ``best`` first cells of each user are returned, by
    prediction, support and isbn, and few others; so the number of rows does not
    grow with the books that a popular book is a neighbour of.
    """
    nb = item_neighbors.select("isbn", F.col("neighbor_isbn").alias("j"), "sim")
    k = known.select("user_id", F.col("isbn").alias("j"), "centered")
    if best is not None:
        return _best_scores(nb, k.join(means, "user_id"), best)
    if wanted is None:
        contrib = salted_join(k, nb, "j", spread_by="user_id")
    else:
        contrib = wanted.select("user_id", "isbn").join(nb, "isbn").join(k, ["user_id", "j"])
    grouped = contrib.groupBy("user_id", "isbn").agg(
        F.sum(F.col("sim") * F.col("centered")).alias("_ws"), F.sum("sim").alias("support"))
    return (_unseen(grouped.where(F.round("support", 9) != 0), known).join(means, "user_id")
            .select("user_id", "isbn", (F.col("mean") + F.col("_ws") / F.col("support")).alias("prediction"), "support"))


USERS_PER_BLOCK = 100_000  # users whose known cells a task holds
ITEMS_PER_BLOCK = 100_000  # items whose neighbours a task holds
LEAST_BLOCKS = 8  # blocks of users even on small tables, to keep the cores busy
TERMS_AT_ONCE = 1_000_000  # products of a similarity and a rating that a task adds up at a time


def _best_scores(nb: DataFrame, known: DataFrame, best: int) -> DataFrame:
    """The ``best`` cells of each user within every block of items.

    A task scores a block of users on a block of items. It gets the users'
    ratings and the items' neighbours, which are few, and adds up their far more
    numerous products itself, so that only the best cells leave it.
    """
    users = known.agg(F.approx_count_distinct("user_id")).first()[0]
    items = nb.agg(F.approx_count_distinct("isbn")).first()[0]
    a, b = max(LEAST_BLOCKS, -(-users // USERS_PER_BLOCK)), max(1, -(-items // ITEMS_PER_BLOCK))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    cells = known.select("user_id", "j", "centered", "mean", F.pmod(F.xxhash64("user_id"), F.lit(a)).cast("int").alias("a"),
                         every(b).alias("b"))
    pairs = nb.select("isbn", "j", "sim", every(a).alias("a"), F.pmod(F.xxhash64("isbn"), F.lit(b)).cast("int").alias("b"))
    return cells.groupBy("a", "b").cogroup(pairs.groupBy("a", "b")).applyInArrow(
        lambda mine, near: _score_block(mine, near, best), "user_id long, isbn string, prediction double, support double")


def _score_block(cells: pa.Table, near: pa.Table, best: int) -> pa.Table:
    """The ``best`` unknown items of each user of ``cells`` among the items of ``near``."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]
    # Items are numbered in the order of their isbns, which breaks ties.
    items = pc.unique(near["isbn"]).sort()
    item = pc.index_in(near["isbn"], items).to_numpy()
    books = pc.unique(near["j"])
    book = pc.index_in(near["j"], books).to_numpy()
    order = np.lexsort((item, book))
    item, sim = item[order].astype(np.int64), near["sim"].to_numpy()[order]
    sizes = np.bincount(book, minlength=len(books))
    starts = np.cumsum(sizes) - sizes

    cells = cells.sort_by([("user_id", "ascending"), ("j", "ascending")])
    ids, user = np.unique(cells["user_id"].to_numpy(), return_inverse=True)
    centered, mean = cells["centered"].to_numpy(), cells["mean"].to_numpy()
    rated = pc.fill_null(pc.index_in(cells["j"], items), -1).to_numpy()
    at = pc.fill_null(pc.index_in(cells["j"], books), -1).to_numpy()
    terms = np.where(at >= 0, np.append(sizes, 0)[at], 0)
    # Whole users at a time, about TERMS_AT_ONCE products of them.
    first = np.searchsorted(user, np.arange(len(ids) + 1))
    done = np.append(0, np.cumsum(terms))[first]
    low = 0
    while low < len(ids):
        high = max(low + 1, int(np.searchsorted(done, done[low] + TERMS_AT_ONCE, "right")) - 1)
        part = slice(first[low], first[high])
        low, n = high, terms[part]
        cell = np.repeat(np.arange(part.start, part.stop), n)
        if not len(cell):
            continue
        place = np.arange(len(cell)) - np.repeat(np.cumsum(n) - n, n) + starts[at[cell]]
        key, weight = user[cell] * len(items) + item[place], sim[place]
        order = np.argsort(key, kind="stable")
        key, weight, share = key[order], weight[order], (weight * centered[cell])[order]
        begin = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        key, support, share = key[begin], np.add.reduceat(weight, begin), np.add.reduceat(share, begin)
        seen = (user[part] * len(items) + rated[part])[rated[part] >= 0]
        keep = (np.round(support, 9) != 0) & ~np.isin(key, seen)
        key, support, share = key[keep], support[keep], share[keep]
        who, what = np.divmod(key, len(items))
        score = mean[first[who]] + share / support
        top = _first_of_each(who, np.round(score, 9), np.round(support, 9), best)
        found.append((ids[who[top]], what[top], score[top], support[top]))
    users, chosen, scores, supports = map(np.concatenate, zip(*found))
    return pa.table({"user_id": users, "isbn": items.take(pa.array(chosen)), "prediction": scores, "support": supports})


def _first_of_each(group: np.ndarray, score: np.ndarray, support: np.ndarray, best: int) -> np.ndarray:
    """Places of the ``best`` first rows of each group by score, then support, both descending, then place."""
    ends = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(group))
    kept, start = [np.zeros(0, np.int64)], 0
    for end in ends:
        rows = np.arange(start, end)
        if len(rows) > best:
            # Only rows that reach the last score wanted are sorted.
            rows = rows[score[rows] >= np.partition(score[rows], -best)[-best]]
            rows = rows[np.lexsort((rows, -support[rows], -score[rows]))[:best]]
        kept.append(rows)
        start = end
    return np.concatenate(kept)


def ibcf_predict(item_neighbors: DataFrame, known: DataFrame, means: DataFrame,
                 wanted: DataFrame | None = None) -> DataFrame:
    """The predictions of :func:`ibcf_scores` without their support."""
    return ibcf_scores(item_neighbors, known, means, wanted).drop("support")


def prediction_matrix(known: DataFrame, predictions: DataFrame) -> DataFrame:
    """Known cells (source 'known') plus predictions for the other cells (source 'predicted')."""
    k = known.select("user_id", "isbn", F.col("rating").cast("double").alias("value"),
                     F.lit("known").alias("source"))
    p = _unseen(predictions, known).select("user_id", "isbn", F.col("prediction").alias("value"),
                                           F.lit("predicted").alias("source"))
    return k.unionByName(p)


def recommend_top_n(predictions: DataFrame, known: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best unseen items per user by prediction, ties to the smaller isbn."""
    cand = _unseen(predictions, known)
    return (top_k(cand, "user_id", "isbn", "prediction", n)
            .select("user_id", "rank", "isbn", F.col("prediction").alias("score")))


# ---------------------------------------------------------------- evaluation

def accuracy_by_user(predictions: DataFrame, unknown: DataFrame) -> DataFrame:
    """Per-user RMSE, MSE and MAE over the hidden cells that were scored."""
    err = (predictions.join(unknown.select("user_id", "isbn", "rating"), ["user_id", "isbn"])
           .select("user_id", (F.col("prediction") - F.col("rating")).alias("e")))
    return (err.groupBy("user_id")
            .agg(F.avg(F.col("e") * F.col("e")).alias("mse"), F.avg(F.abs("e")).alias("mae"))
            .select("user_id", F.sqrt("mse").alias("rmse"), "mse", "mae"))


def accuracy_overall(predictions: DataFrame, unknown: DataFrame, model: str) -> DataFrame:
    """Pooled errors over all hidden cells, with coverage ``n_scored / n_hidden``."""
    cells = (unknown.select("user_id", "isbn", "rating")
             .join(predictions.select("user_id", "isbn", "prediction"), ["user_id", "isbn"], "left"))
    e = F.col("prediction") - F.col("rating")
    agg = cells.agg(F.count(F.lit(1)).alias("n_hidden"), F.count("prediction").alias("n_scored"),
                    F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"))
    return agg.select(F.lit(model).alias("model"), F.col("n_hidden").cast("bigint"),
                      F.col("n_scored").cast("bigint"),
                      F.when(F.col("n_hidden") > 0, F.col("n_scored") / F.col("n_hidden")).alias("coverage"),
                      F.sqrt("mse").alias("rmse"), "mse", "mae")


def _bin(x: Column, lo: float, width: float) -> Column:
    # Rounded, so that a value on a bin's upper edge does not cross it by a rounding error.
    return F.greatest(F.ceil(F.round((x - F.lit(lo)) / F.lit(width), 9)), F.lit(1)).cast("int")


def histogram(df: DataFrame, col: str, width: float = 1.0, lo: float = 0.0) -> DataFrame:
    """Equal-width counts ``(midpoint, n)`` from ``lo``, empty inner bins included.

    Bin b covers ``(lo + (b-1) w, lo + b w]``; ``lo`` itself falls in bin 1.
    """
    binned = df.where(F.col(col).isNotNull()).select(_bin(F.col(col), lo, width).alias("b"))
    counts = binned.groupBy("b").agg(F.count(F.lit(1)).alias("n"))
    bins = counts.agg(F.max("b").alias("top")).where(F.col("top").isNotNull()) \
        .select(F.explode(F.sequence(F.lit(1), F.col("top"))).alias("b"))
    return (bins.join(counts, "b", "left")
            .select((F.lit(lo) + (F.col("b") - 0.5) * F.lit(width)).alias("midpoint"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def compare_histograms(a: DataFrame, b: DataFrame, col: str, name_a: str, name_b: str,
                       width: float = 1.0, lo: float = 0.0) -> DataFrame:
    """Two histograms on shared bins: 0 inside a side's range, null beyond its top bin."""
    def counts(df: DataFrame, tag: str) -> DataFrame:
        return (df.where(F.col(col).isNotNull())
                .select(F.lit(tag).alias("side"), _bin(F.col(col), lo, width).alias("b"))
                .groupBy("side", "b").agg(F.count(F.lit(1)).alias("n")))

    both = counts(a, name_a).unionByName(counts(b, name_b))
    wide = both.groupBy("b").pivot("side", [name_a, name_b]).agg(F.first("n"))
    tops = both.groupBy().pivot("side", [name_a, name_b]).agg(F.max("b"))
    tops = tops.select(F.col(name_a).alias("_ta"), F.col(name_b).alias("_tb"))
    bins = (tops.where(F.coalesce("_ta", "_tb").isNotNull())
            .select("_ta", "_tb", F.explode(F.sequence(F.lit(1), F.greatest("_ta", "_tb"))).alias("b")))
    out = bins.join(wide, "b", "left")

    def side(name: str, top: str) -> Column:
        return F.when(F.col("b") <= F.col(top), F.coalesce(F.col(name), F.lit(0))).cast("bigint")

    return out.select((F.lit(lo) + (F.col("b") - 0.5) * F.lit(width)).alias("midpoint"),
                      side(name_a, "_ta").alias(f"n_{name_a}"), side(name_b, "_tb").alias(f"n_{name_b}"))


def pivot_ranked(ranked: DataFrame, key: str, value: str, n: int = 10,
                 prefix: str = "book_") -> DataFrame:
    """One row per key with columns ``{prefix}1 .. {prefix}n`` by rank; gaps are null."""
    wide = ranked.groupBy(key).pivot("rank", list(range(1, n + 1))).agg(F.first(value))
    return wide.select(key, *[F.col(str(r)).alias(f"{prefix}{r}") for r in range(1, n + 1)])
