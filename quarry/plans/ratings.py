"""Book-rating jobs: profiling, cleaning, and the two recommenders.

The cleaning job turns raw ratings into the dense, deduplicated rating matrix
the recommenders use:

1. valid ratings: explicit ratings (1..10) with well-formed isbns; the rest is
   quarantined with a reason;
2. support filter, once: users with 30 < n < 300 valid ratings and isbns with
   more than 30, both counted on the same valid ratings;
3. reference cleaning: readers that occur in the unfiltered ratings, and one
   catalogue row per edition group among the books that occur there; ratings
   of other editions are dropped, not merged;
4. one cell per (user, isbn) with the highest rating.

The recommender jobs then split users into training and test users (one hidden
rating per test user), predict the hidden cells and report errors.

Each ``*_SQL`` constant states the same result in plain SQL over the raw
tables, for checking the Spark job against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ratings as ops
from quarry.operators import recommend as cf
from quarry.session import run_dir
from quarry.sources.batches import add_batch, read_batches
from quarry.sources.files import write_csv, write_table
from quarry.sources.tables import load_table


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load_table(spark, folder, name)


# ================================================================ profiling

def ratings_profile_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Table sizes of readers, books and ratings; also writes both rating-frequency
    histograms and both top-10 lists into the run folder."""
    out = out_dir or run_dir(spark, "ratings_profile_report")
    ratings, readers, books = (_raw(spark, folder, n) for n in ("book_ratings", "readers", "books"))
    write_table(ops.frequency_histogram(ratings, "user_id", readers), f"{out}/user_rating_histogram")
    write_table(ops.frequency_histogram(ratings, "isbn"), f"{out}/book_rating_histogram")
    write_table(ops.top_rated_items(ratings, books), f"{out}/top_rated_books")
    write_table(ops.top_active_users(ratings), f"{out}/top_active_users")
    sizes = ops.table_sizes({"readers": readers, "books": books, "book_ratings": ratings})
    return write_table(sizes, f"{out}/table_sizes")


def user_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many registered readers have exactly N rating rows (any rows)."""
    return ops.frequency_histogram(_raw(spark, folder, "book_ratings"), "user_id",
                                   _raw(spark, folder, "readers"))


def book_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many isbns, as typed and catalogued or not, have exactly N rating rows."""
    return ops.frequency_histogram(_raw(spark, folder, "book_ratings"), "isbn")


def top_rated_books(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The catalogued books with the most ratings (by count)."""
    return ops.top_rated_items(_raw(spark, folder, "book_ratings"), _raw(spark, folder, "books"), n)


def top_active_users(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The users with the most rating rows."""
    return ops.top_active_users(_raw(spark, folder, "book_ratings"), n)


def approx_distinct_keys(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct raters and isbns (HyperLogLog++, fixed memory)."""
    return ops.approx_distinct_keys(_raw(spark, folder, "book_ratings"), rsd)


def referenced_readers(spark: SparkSession, folder: str) -> DataFrame:
    """Readers and catalogue books that occur in the unfiltered ratings, with row counts."""
    return ops.referenced_entities(*(_raw(spark, folder, n) for n in ("book_ratings", "readers", "books")))


# ================================================================ cleaning

def valid_ratings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Explicit ratings with well-formed isbns; writes the rejected rows with a reason."""
    out = out_dir or run_dir(spark, "valid_ratings")
    raw = _raw(spark, folder, "book_ratings")
    write_table(ops.rejected_ratings(raw), f"{out}/quarantine")
    return write_table(ops.valid_ratings(raw), f"{out}/valid_ratings")


def active_band_users(spark: SparkSession, folder: str, user_min: int = 30,
                      user_max: int = 300) -> DataFrame:
    """Users with ``user_min < n < user_max`` valid ratings."""
    valid = ops.valid_ratings(_raw(spark, folder, "book_ratings"))
    return ops.keys_by_support(valid, "user_id", user_min, user_max)


def popular_books(spark: SparkSession, folder: str, item_min: int = 30) -> DataFrame:
    """Isbns with more than ``item_min`` valid ratings, catalogued or not."""
    valid = ops.valid_ratings(_raw(spark, folder, "book_ratings"))
    return ops.keys_by_support(valid, "isbn", item_min)


def dense_ratings(spark: SparkSession, folder: str, item_min: int = 30, user_min: int = 30,
                  user_max: int = 300) -> DataFrame:
    """Valid ratings whose user and isbn both pass the support bands (one pass)."""
    valid = ops.valid_ratings(_raw(spark, folder, "book_ratings"))
    return ops.dense_ratings(valid, item_min, user_min, user_max)


def dedupe_books(spark: SparkSession, folder: str) -> DataFrame:
    """One catalogue row per title, author, publisher and year; incomplete rows dropped."""
    return ops.dedupe_items(_raw(spark, folder, "books"))


def rating_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """One cell per (user, isbn) of the valid ratings: highest rating and row count."""
    return ops.rating_matrix(ops.valid_ratings(_raw(spark, folder, "book_ratings")))


def clean_ratings(raw: DataFrame, readers: DataFrame, books: DataFrame,
                  item_min: int = 30, user_min: int = 30, user_max: int = 300,
                  valid: DataFrame | None = None) -> dict[str, DataFrame]:
    """The cleaning chain as lazy DataFrames: valid, dense, users, books, matrix."""
    valid = valid if valid is not None else ops.valid_ratings(raw)
    dense = ops.dense_ratings(valid, item_min, user_min, user_max)
    users = ops.referenced(readers, raw, "user_id")
    editions = ops.referenced(ops.dedupe_items(books), raw, "isbn")
    kept = ops.enforce_references(dense, users, editions)
    matrix = ops.rating_matrix(kept).select("user_id", "isbn", "rating")
    return {"valid": valid, "dense": dense, "users": users, "books": editions, "matrix": matrix}


def ratings_cleaning_job(spark: SparkSession, folder: str, out_dir: str | None = None,
                         item_min: int = 30, user_min: int = 30, user_max: int = 300) -> DataFrame:
    """Raw ratings to the clean rating matrix ``(user_id, isbn, rating)``.

    Writes the quarantine, the valid ratings, the cleaned users and books and
    the matrix; each later step reads the written table.
    """
    out = out_dir or run_dir(spark, "ratings_cleaning_job")
    raw, readers, books = (_raw(spark, folder, n) for n in ("book_ratings", "readers", "books"))
    write_table(ops.rejected_ratings(raw), f"{out}/quarantine")
    valid = write_table(ops.valid_ratings(raw), f"{out}/valid_ratings")
    steps = clean_ratings(raw, readers, books, item_min, user_min, user_max, valid=valid)
    users = write_table(steps["users"], f"{out}/users")
    editions = write_table(steps["books"], f"{out}/books")
    kept = ops.enforce_references(steps["dense"], users, editions)
    return write_table(ops.rating_matrix(kept).select("user_id", "isbn", "rating"), f"{out}/matrix")


def rating_matrix_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Users, isbns, cells and sparsity of the matrix after each cleaning stage."""
    raw, readers, books = (_raw(spark, folder, n) for n in ("book_ratings", "readers", "books"))
    steps = clean_ratings(raw, readers, books)
    return (ops.matrix_stats(steps["valid"], "valid")
            .unionByName(ops.matrix_stats(steps["dense"], "dense"))
            .unionByName(ops.matrix_stats(steps["matrix"], "clean")))


def merge_rating_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Merge a batch of raw ratings into the rating matrix stored at ``store`` and return the matrix.

    Only the cells of the batch's own valid rows are written; the first batch
    creates the store. Reading merges the batches: the higher rating wins and
    row counts add up. A batch that was merged before changes nothing.
    """
    add_batch(ops.rating_matrix(ops.valid_ratings(batch)), store, batch_id)
    return ops.merge_matrix(read_batches(spark, store))


# ================================================================ recommenders

class RecommenderInputs:
    """The split and centred cells shared by both models, built lazily once."""

    def __init__(self, split: DataFrame):
        self.split = split
        self.centered = cf.center_ratings(self.split)
        self.train = self.centered.where(F.col("role") == cf.TRAIN)
        self.known = self.centered.where(F.col("role") == cf.KNOWN)
        self.unknown = self.split.where(F.col("role") == cf.UNKNOWN)
        self.means = cf.user_means(self.known)

    @classmethod
    def from_matrix(cls, matrix: DataFrame, k: int = 5, fold: int = 0, seed: int = 0) -> "RecommenderInputs":
        return cls(cf.split_ratings(matrix, k, fold, seed))

    def user_neighbors(self, nn: int = 25) -> DataFrame:
        return cf.user_neighbors(cf.user_similarity(self.known, self.train), nn)

    def predictions(self, model: str = "ubcf", nn: int = 25, k_items: int = 30,
                    wanted: DataFrame | None = None) -> DataFrame:
        """The model's predictions, or those of the ``wanted`` cells; its neighbours are written once and read back."""
        if model in ("ubcf", "ubcf_weighted"):
            return cf.ubcf_predict(_kept(self.user_neighbors(nn), "user_neighbors"), self.train, self.known,
                                   self.means, weighted=model == "ubcf_weighted", wanted=wanted)
        if model == "ibcf":
            return cf.ibcf_predict(_kept(cf.item_similarity(self.train, k_items), "item_neighbors"), self.known,
                                   self.means, wanted)
        raise ValueError(f"unknown model {model!r}")

    def user_errors(self, model: str) -> DataFrame:
        """Each test user's error. Only the hidden cells are predicted."""
        return cf.accuracy_by_user(self.predictions(model, wanted=self.unknown), self.unknown)


def _kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a run folder of its own and read back."""
    return write_table(df, run_dir(df.sparkSession, name))


def _inputs(spark: SparkSession, folder: str, out_dir: str | None = None) -> RecommenderInputs:
    """Clean matrix and its split, both written once and read back by every later step."""
    out = out_dir or run_dir(spark, "recommender_inputs")
    matrix = ratings_cleaning_job(spark, folder, out_dir=f"{out}/matrix")
    return RecommenderInputs(write_table(cf.split_ratings(matrix), f"{out}/split"))


def rating_split(spark: SparkSession, folder: str, k: int = 5, fold: int = 0, seed: int = 0) -> DataFrame:
    """Clean matrix cells with role train, known or unknown (one hidden cell per test user)."""
    return cf.split_ratings(ratings_cleaning_job(spark, folder), k, fold, seed)


def user_centered_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Train and known cells centred on the user's mean over the cells the model may see."""
    return _inputs(spark, folder).centered.select("user_id", "isbn", "rating", "mean", "centered")


def user_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine between each test user and each training user over co-rated isbns."""
    inp = _inputs(spark, folder)
    return cf.user_similarity(inp.known, inp.train)


def user_neighbors(spark: SparkSession, folder: str, nn: int = 25) -> DataFrame:
    """The ``nn`` most similar training users of each test user."""
    return _inputs(spark, folder).user_neighbors(nn)


def ubcf_predictions(spark: SparkSession, folder: str, nn: int = 25) -> DataFrame:
    """User-based predictions: mean plus the average centred rating of neighbours."""
    return _inputs(spark, folder).predictions("ubcf", nn)


def ubcf_weighted_predictions(spark: SparkSession, folder: str, nn: int = 25) -> DataFrame:
    """User-based predictions weighted by similarity."""
    return _inputs(spark, folder).predictions("ubcf_weighted", nn)


def ubcf_member_predictions(spark: SparkSession, folder: str, user_ids: list[int] | None = None,
                            nn: int = 25) -> DataFrame:
    """User-based predictions for training users, never their own neighbour.

    A user's own training cells play the known role; neighbours are the other
    training users; only isbns the user has not rated are predicted.
    """
    inp = _inputs(spark, folder)
    train = inp.train
    members = train
    if user_ids is not None:
        ids = spark.createDataFrame([(int(u),) for u in user_ids], "user_id bigint")
        members = train.join(ids, "user_id", "left_semi")
    sim = cf.user_similarity(members, train, exclude_self=True)
    means = cf.user_means(members)
    return cf.ubcf_predict(_kept(cf.user_neighbors(sim, nn), "member_neighbors"), train, members, means)


def item_similarity(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    """Item-item similarity on centred training cells, ``k`` neighbours per isbn."""
    return cf.item_similarity(_inputs(spark, folder).train, k)


def ibcf_predictions(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    """Item-based predictions from each test user's known cells."""
    return _inputs(spark, folder).predictions("ibcf", k_items=k)


def prediction_matrix(spark: SparkSession, folder: str, model: str = "ubcf") -> DataFrame:
    """Known cells of test users plus the model's predictions for the rest."""
    inp = _inputs(spark, folder)
    return cf.prediction_matrix(inp.known, inp.predictions(model))


def accuracy_by_user(spark: SparkSession, folder: str, model: str = "ubcf") -> DataFrame:
    """Per test user RMSE, MSE and MAE of the hidden cell's prediction."""
    return _inputs(spark, folder).user_errors(model)


def _evaluation(spark: SparkSession, folder: str, model: str, out_dir: str | None) -> DataFrame:
    out = out_dir or run_dir(spark, f"{model}_evaluation")
    matrix = ratings_cleaning_job(spark, folder, out_dir=f"{out}/cleaning")
    inp = RecommenderInputs(write_table(cf.split_ratings(matrix), f"{out}/split"))
    if model == "ubcf":
        pred = cf.ubcf_predict(write_table(inp.user_neighbors(), f"{out}/user_neighbors"),
                               inp.train, inp.known, inp.means)
    else:
        neigh = write_table(cf.item_similarity(inp.train), f"{out}/item_neighbors")
        pred = cf.ibcf_predict(neigh, inp.known, inp.means)
    pred = write_table(pred, f"{out}/predictions")
    write_table(cf.accuracy_by_user(pred, inp.unknown), f"{out}/user_errors")
    return cf.accuracy_overall(pred, inp.unknown, model)


def ubcf_evaluation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean, split, predict hidden cells user-based; pooled errors and coverage."""
    return _evaluation(spark, folder, "ubcf", out_dir)


def ibcf_evaluation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The same split and hidden cells, predicted item-based."""
    return _evaluation(spark, folder, "ibcf", out_dir)


def error_histogram(spark: SparkSession, folder: str, model: str = "ubcf") -> DataFrame:
    """Width-1 histogram of per-user RMSE from 0, empty inner bins included."""
    return cf.histogram(accuracy_by_user(spark, folder, model), "rmse")


def error_histogram_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user RMSE histograms of both models on shared width-1 bins."""
    inp = _inputs(spark, folder)
    return cf.compare_histograms(inp.user_errors("ubcf"), inp.user_errors("ibcf"), "rmse", "ubcf", "ibcf")


def model_error_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user RMSE of both models side by side, users scored by either."""
    inp = _inputs(spark, folder)
    return compare_errors(inp.user_errors("ubcf"), inp.user_errors("ibcf"))


def compare_errors(ubcf: DataFrame, ibcf: DataFrame) -> DataFrame:
    """Per-user RMSE of two error tables side by side."""
    return (ubcf.select("user_id", F.col("rmse").alias("rmse_ubcf"))
            .join(ibcf.select("user_id", F.col("rmse").alias("rmse_ibcf")), "user_id", "full_outer"))


def recommend_top_n(spark: SparkSession, folder: str, model: str = "ubcf", n: int = 10) -> DataFrame:
    """The ``n`` best unseen isbns per test user under one model."""
    inp = _inputs(spark, folder)
    return cf.recommend_top_n(inp.predictions(model), inp.known, n)


def top10_recommendation_export(spark: SparkSession, folder: str, model: str = "ubcf",
                                out_dir: str | None = None, width: int = 12) -> DataFrame:
    """Ten best books per user as short titles, one row per user, written as headed CSV."""
    out = out_dir or run_dir(spark, "top10_recommendation_export")
    inp = _inputs(spark, folder, out_dir=f"{out}/inputs")
    recs = cf.recommend_top_n(inp.predictions(model), inp.known, 10)
    titles = _raw(spark, folder, "books").select("isbn", F.substring("book_title", 1, width).alias("title"))
    named = recs.join(titles, "isbn", "left")
    wide = write_table(cf.pivot_ranked(named, "user_id", "title", 10, "book_"), f"{out}/table")
    write_csv(wide, f"{out}/csv")
    return wide


def ibcf_top10_recommendation_export(spark: SparkSession, folder: str, out_dir: str | None = None,
                                     width: int = 12) -> DataFrame:
    """The same export under the item-based model: ten short titles per test user."""
    out = out_dir or run_dir(spark, "ibcf_top10_recommendation_export")
    return top10_recommendation_export(spark, folder, "ibcf", out, width)


# ================================================================ reference SQL

_VALID = """valid AS (
  SELECT user_id, isbn, book_rating FROM book_ratings
  WHERE book_rating > 0 AND book_rating <= 10 AND regexp_full_match(isbn, '[A-Za-z0-9]+'))"""

_DEDUPE = """dedup AS (
  SELECT isbn, book_title, book_author, publisher, year_of_publication, n_editions FROM (
    SELECT *, row_number() OVER g AS rn, count(*) OVER g AS n_editions FROM books
    WHERE book_title IS NOT NULL AND book_author IS NOT NULL AND publisher IS NOT NULL
      AND year_of_publication IS NOT NULL
    WINDOW g AS (PARTITION BY book_title, book_author, publisher, year_of_publication ORDER BY isbn
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
  WHERE rn = 1)"""

_DENSE = """band AS (SELECT user_id FROM valid GROUP BY user_id HAVING count(*) > 30 AND count(*) < 300),
popular AS (SELECT isbn FROM valid GROUP BY isbn HAVING count(*) > 30),
dense AS (SELECT * FROM valid WHERE user_id IN (SELECT user_id FROM band)
                               AND isbn IN (SELECT isbn FROM popular))"""

CLEAN_SQL = _VALID + ",\n" + _DEDUPE + ",\n" + _DENSE + """,
clean AS (
  SELECT user_id, isbn, CAST(max(book_rating) AS INTEGER) AS rating FROM dense
  WHERE user_id IN (SELECT user_id FROM readers WHERE user_id IN (SELECT user_id FROM book_ratings))
    AND isbn IN (SELECT isbn FROM dedup WHERE isbn IN (SELECT isbn FROM book_ratings))
  GROUP BY user_id, isbn)"""

VALID_RATINGS_SQL = "WITH " + _VALID + "\nSELECT * FROM valid"

ACTIVE_BAND_USERS_SQL = "WITH " + _VALID + """
SELECT user_id, count(*) AS n FROM valid GROUP BY user_id HAVING count(*) > 30 AND count(*) < 300"""

POPULAR_BOOKS_SQL = "WITH " + _VALID + """
SELECT isbn, count(*) AS n FROM valid GROUP BY isbn HAVING count(*) > 30"""

DENSE_RATINGS_SQL = "WITH " + _VALID + ",\n" + _DENSE + "\nSELECT user_id, isbn, book_rating FROM dense"

DEDUPE_BOOKS_SQL = "WITH " + _DEDUPE + "\nSELECT * FROM dedup"

RATING_MATRIX_SQL = "WITH " + _VALID + """
SELECT user_id, isbn, CAST(max(book_rating) AS INTEGER) AS rating, count(*) AS n_rows
FROM valid GROUP BY user_id, isbn"""

RATINGS_CLEANING_JOB_SQL = "WITH " + CLEAN_SQL + "\nSELECT * FROM clean"

RATING_MATRIX_STATS_SQL = "WITH " + CLEAN_SQL + """,
stages AS (
  SELECT 'valid' AS stage, user_id, isbn FROM valid
  UNION ALL SELECT 'dense', user_id, isbn FROM dense
  UNION ALL SELECT 'clean', user_id, isbn FROM clean),
cells AS (SELECT DISTINCT stage, user_id, isbn FROM stages)
SELECT stage, count(DISTINCT user_id) AS n_users, count(DISTINCT isbn) AS n_items, count(*) AS n_cells,
       CASE WHEN count(DISTINCT user_id) * count(DISTINCT isbn) > 0
            THEN 1 - count(*) / (count(DISTINCT user_id) * count(DISTINCT isbn)) END AS sparsity
FROM cells GROUP BY stage"""

REFERENCED_READERS_SQL = """
SELECT 'user' AS kind, CAST(r.user_id AS VARCHAR) AS key, count(*) AS n
FROM book_ratings AS br JOIN readers AS r ON br.user_id = r.user_id GROUP BY r.user_id
UNION ALL
SELECT 'book' AS kind, b.isbn AS key, count(*) AS n
FROM book_ratings AS br JOIN books AS b ON br.isbn = b.isbn GROUP BY b.isbn"""

USER_RATING_HISTOGRAM_SQL = """
SELECT num_ratings, count(*) AS bin_size FROM (
  SELECT br.user_id, count(*) AS num_ratings FROM book_ratings AS br
  JOIN readers AS r ON br.user_id = r.user_id GROUP BY br.user_id)
GROUP BY num_ratings"""

BOOK_RATING_HISTOGRAM_SQL = """
SELECT num_ratings, count(*) AS bin_size FROM (
  SELECT isbn, count(*) AS num_ratings FROM book_ratings GROUP BY isbn)
GROUP BY num_ratings"""

TOP_RATED_BOOKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, isbn) AS INTEGER) AS rank, isbn, book_title, n FROM (
  SELECT b.isbn, b.book_title, count(br.book_rating) AS n
  FROM book_ratings AS br JOIN books AS b ON br.isbn = b.isbn GROUP BY b.isbn, b.book_title)
ORDER BY n DESC, isbn LIMIT 10"""

TOP_ACTIVE_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id AS name, n FROM (
  SELECT user_id, count(*) AS n FROM book_ratings GROUP BY user_id)
ORDER BY n DESC, user_id LIMIT 10"""

RATINGS_PROFILE_REPORT_SQL = """
SELECT 'readers' AS table_name, count(*) AS n FROM readers
UNION ALL SELECT 'books', count(*) FROM books
UNION ALL SELECT 'book_ratings', count(*) FROM book_ratings"""


def _h(text: str) -> str:
    return f"CAST(('0x' || substr(md5({text}), 1, 8)) AS BIGINT)"


_SPLIT = CLEAN_SQL + f""",
hashed AS (
  SELECT user_id, isbn, rating,
         {_h("'0:' || CAST(user_id AS VARCHAR) || ':' || isbn")} AS h,
         {_h("'0:' || CAST(user_id AS VARCHAR)")} % 5 AS bucket
  FROM clean),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY h, isbn) AS rn,
            count(*) OVER (PARTITION BY user_id) AS n FROM hashed),
split AS (
  SELECT user_id, isbn, rating,
         CASE WHEN NOT (bucket = 0 AND n >= 2) THEN 'train' WHEN rn = 1 THEN 'unknown' ELSE 'known' END AS role
  FROM ranked),
seen AS (SELECT * FROM split WHERE role <> 'unknown'),
centered AS (
  SELECT s.user_id, s.isbn, s.rating, m.mean, s.rating - m.mean AS centered, s.role
  FROM seen AS s JOIN (SELECT user_id, avg(rating) AS mean FROM seen GROUP BY user_id) AS m
  ON s.user_id = m.user_id),
train AS (SELECT * FROM centered WHERE role = 'train'),
known AS (SELECT * FROM centered WHERE role = 'known'),
unknown AS (SELECT * FROM split WHERE role = 'unknown'),
means AS (SELECT DISTINCT user_id, mean FROM known),
usim AS (
  SELECT user_id, neighbor_id, n_common, cosine, (1 + cosine) / 2 AS sim FROM (
    SELECT q.user_id, t.user_id AS neighbor_id, count(*) AS n_common,
           CASE WHEN sqrt(sum(q.centered * q.centered) * sum(t.centered * t.centered)) > 0
                THEN sum(q.centered * t.centered) / sqrt(sum(q.centered * q.centered) * sum(t.centered * t.centered))
           END AS cosine
    FROM known AS q JOIN train AS t ON q.isbn = t.isbn GROUP BY q.user_id, t.user_id)
  WHERE cosine IS NOT NULL),
uneigh AS (
  SELECT * FROM (
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(sim, 9) DESC, neighbor_id)
                         AS INTEGER) AS rank, neighbor_id, sim FROM usim)
  WHERE rank <= 25),
ucontrib AS (
  SELECT nb.user_id, t.isbn, t.centered, nb.sim FROM uneigh AS nb JOIN train AS t ON t.user_id = nb.neighbor_id
  WHERE NOT EXISTS (SELECT 1 FROM known AS k WHERE k.user_id = nb.user_id AND k.isbn = t.isbn)),
ubcf AS (
  SELECT c.user_id, c.isbn, m.mean + avg(c.centered) AS prediction, count(*) AS n_neighbors
  FROM ucontrib AS c JOIN means AS m ON c.user_id = m.user_id GROUP BY c.user_id, c.isbn, m.mean),
ubcf_weighted AS (
  SELECT c.user_id, c.isbn, m.mean + sum(c.sim * c.centered) / sum(c.sim) AS prediction
  FROM ucontrib AS c JOIN means AS m ON c.user_id = m.user_id GROUP BY c.user_id, c.isbn, m.mean
  HAVING abs(sum(c.sim)) > 1e-9),
isim_half AS (
  SELECT i, j, (1 + cosine) / 2 AS sim FROM (
    SELECT a.isbn AS i, b.isbn AS j,
           CASE WHEN sqrt(sum(a.centered * a.centered) * sum(b.centered * b.centered)) > 0
                THEN sum(a.centered * b.centered) / sqrt(sum(a.centered * a.centered) * sum(b.centered * b.centered))
           END AS cosine
    FROM train AS a JOIN train AS b ON a.user_id = b.user_id AND a.isbn <> b.isbn GROUP BY a.isbn, b.isbn)
  WHERE cosine IS NOT NULL),
ineigh AS (
  SELECT * FROM (
    SELECT i AS isbn, CAST(row_number() OVER (PARTITION BY i ORDER BY round(sim, 9) DESC, j) AS INTEGER) AS rank,
           j AS neighbor_isbn, sim FROM isim_half)
  WHERE rank <= 30),
ibcf AS (
  SELECT g.user_id, g.isbn, m.mean + g.ws / g.w AS prediction FROM (
    SELECT k.user_id, nb.isbn, sum(nb.sim * k.centered) AS ws, sum(nb.sim) AS w
    FROM known AS k JOIN ineigh AS nb ON nb.neighbor_isbn = k.isbn
    WHERE NOT EXISTS (SELECT 1 FROM known AS k2 WHERE k2.user_id = k.user_id AND k2.isbn = nb.isbn)
    GROUP BY k.user_id, nb.isbn) AS g JOIN means AS m ON g.user_id = m.user_id
  WHERE abs(g.w) > 1e-9)"""


def split_sql(fold: int) -> str:
    """The steps up to both models' predictions, with the hidden cells of another fold."""
    return _SPLIT.replace("bucket = 0 ", f"bucket = {fold} ")


def _errors(model: str) -> str:
    return f"""
SELECT p.user_id, sqrt(avg((p.prediction - u.rating) * (p.prediction - u.rating))) AS rmse,
       avg((p.prediction - u.rating) * (p.prediction - u.rating)) AS mse,
       avg(abs(p.prediction - u.rating)) AS mae
FROM {model} AS p JOIN unknown AS u ON p.user_id = u.user_id AND p.isbn = u.isbn GROUP BY p.user_id"""


def _overall(model: str) -> str:
    return f"""
SELECT '{model}' AS model, count(*) AS n_hidden, count(p.prediction) AS n_scored,
       CASE WHEN count(*) > 0 THEN count(p.prediction) / count(*) END AS coverage,
       sqrt(avg((p.prediction - u.rating) * (p.prediction - u.rating))) AS rmse,
       avg((p.prediction - u.rating) * (p.prediction - u.rating)) AS mse,
       avg(abs(p.prediction - u.rating)) AS mae
FROM unknown AS u LEFT JOIN {model} AS p ON p.user_id = u.user_id AND p.isbn = u.isbn"""


RATING_SPLIT_SQL = "WITH " + _SPLIT + "\nSELECT user_id, isbn, rating, role FROM split"
UBCF_MEMBER_PREDICTIONS_SQL = "WITH " + _SPLIT + """,
msim AS (
  SELECT user_id, neighbor_id, (1 + cosine) / 2 AS sim FROM (
    SELECT q.user_id, t.user_id AS neighbor_id,
           CASE WHEN sqrt(sum(q.centered * q.centered) * sum(t.centered * t.centered)) > 0
                THEN sum(q.centered * t.centered) / sqrt(sum(q.centered * q.centered) * sum(t.centered * t.centered))
           END AS cosine
    FROM train AS q JOIN train AS t ON q.isbn = t.isbn AND q.user_id <> t.user_id
    GROUP BY q.user_id, t.user_id)
  WHERE cosine IS NOT NULL),
mneigh AS (
  SELECT * FROM (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(sim, 9) DESC, neighbor_id) AS rank,
           neighbor_id FROM msim)
  WHERE rank <= 25),
mcontrib AS (
  SELECT nb.user_id, t.isbn, t.centered FROM mneigh AS nb JOIN train AS t ON t.user_id = nb.neighbor_id
  WHERE NOT EXISTS (SELECT 1 FROM train AS k WHERE k.user_id = nb.user_id AND k.isbn = t.isbn))
SELECT c.user_id, c.isbn, m.mean + avg(c.centered) AS prediction, count(*) AS n_neighbors
FROM mcontrib AS c JOIN (SELECT DISTINCT user_id, mean FROM train) AS m ON c.user_id = m.user_id
GROUP BY c.user_id, c.isbn, m.mean"""
USER_CENTERED_RATINGS_SQL = "WITH " + _SPLIT + "\nSELECT user_id, isbn, rating, mean, centered FROM centered"
USER_SIMILARITY_SQL = "WITH " + _SPLIT + "\nSELECT * FROM usim"
USER_NEIGHBORS_SQL = "WITH " + _SPLIT + "\nSELECT * FROM uneigh"
UBCF_PREDICTIONS_SQL = "WITH " + _SPLIT + "\nSELECT * FROM ubcf"
UBCF_WEIGHTED_PREDICTIONS_SQL = "WITH " + _SPLIT + "\nSELECT * FROM ubcf_weighted"
ITEM_SIMILARITY_SQL = "WITH " + _SPLIT + "\nSELECT * FROM ineigh"
IBCF_PREDICTIONS_SQL = "WITH " + _SPLIT + "\nSELECT * FROM ibcf"
PREDICTION_MATRIX_SQL = "WITH " + _SPLIT + """
SELECT user_id, isbn, CAST(rating AS DOUBLE) AS value, 'known' AS source FROM known
UNION ALL SELECT user_id, isbn, prediction, 'predicted' FROM ubcf"""
ACCURACY_BY_USER_SQL = "WITH " + _SPLIT + _errors("ubcf")
UBCF_EVALUATION_SQL = "WITH " + _SPLIT + _overall("ubcf")
IBCF_EVALUATION_SQL = "WITH " + _SPLIT + _overall("ibcf")
MODEL_ERROR_COMPARISON_SQL = "WITH " + _SPLIT + f""",
eu AS ({_errors("ubcf")}), ei AS ({_errors("ibcf")})
SELECT coalesce(eu.user_id, ei.user_id) AS user_id, eu.rmse AS rmse_ubcf, ei.rmse AS rmse_ibcf
FROM eu FULL OUTER JOIN ei ON eu.user_id = ei.user_id"""
ERROR_HISTOGRAM_SQL = "WITH " + _SPLIT + f""",
e AS ({_errors("ubcf")}),
b AS (SELECT CAST(greatest(ceil(round(rmse, 9)), 1) AS INTEGER) AS b FROM e),
bins AS (SELECT unnest(range(1, (SELECT max(b) FROM b) + 1)) AS b)
SELECT bins.b - 0.5 AS midpoint, count(b.b) AS n FROM bins LEFT JOIN b ON bins.b = b.b GROUP BY bins.b"""
ERROR_HISTOGRAM_COMPARISON_SQL = "WITH " + _SPLIT + f""",
eu AS ({_errors("ubcf")}), ei AS ({_errors("ibcf")}),
bu AS (SELECT CAST(greatest(ceil(round(rmse, 9)), 1) AS INTEGER) AS b FROM eu),
bi AS (SELECT CAST(greatest(ceil(round(rmse, 9)), 1) AS INTEGER) AS b FROM ei),
tops AS (SELECT (SELECT max(b) FROM bu) AS tu, (SELECT max(b) FROM bi) AS ti),
bins AS (SELECT unnest(range(1, (SELECT greatest(coalesce(tu, 0), coalesce(ti, 0)) FROM tops) + 1)) AS b)
SELECT bins.b - 0.5 AS midpoint,
       CASE WHEN bins.b <= (SELECT tu FROM tops) THEN (SELECT count(*) FROM bu WHERE bu.b = bins.b) END AS n_ubcf,
       CASE WHEN bins.b <= (SELECT ti FROM tops) THEN (SELECT count(*) FROM bi WHERE bi.b = bins.b) END AS n_ibcf
FROM bins"""
RECOMMEND_TOP_N_SQL = "WITH " + _SPLIT + """
SELECT * FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, isbn) AS INTEGER)
         AS rank, isbn, prediction AS score FROM ubcf)
WHERE rank <= 10"""
def _top10_export(model: str) -> str:
    return "WITH " + _SPLIT + f""",
recs AS (
  SELECT * FROM (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, isbn) AS rank,
           isbn FROM {model}) WHERE rank <= 10),
named AS (SELECT r.user_id, r.rank, substring(b.book_title, 1, 12) AS title
          FROM recs AS r LEFT JOIN books AS b ON r.isbn = b.isbn)
SELECT user_id, """ + ", ".join(f"max(CASE WHEN rank = {i} THEN title END) AS book_{i}" for i in range(1, 11)) + """
FROM named GROUP BY user_id"""


TOP10_RECOMMENDATION_EXPORT_SQL = _top10_export("ubcf")
IBCF_TOP10_RECOMMENDATION_EXPORT_SQL = _top10_export("ibcf")
