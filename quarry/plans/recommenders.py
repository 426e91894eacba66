"""Recommender jobs that save models, serve from them, and judge them over all folds.

``recommender_artifacts_save`` runs the recommender once and saves what it
learned; ``saved_evaluation`` starts from such a folder and never touches the
raw ratings. ``new_reader_recommendations`` serves readers whom the cleaning
leaves out from a saved item-based model.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import ratings as ops
from quarry.operators import recommend as cf
from quarry.operators.offsets import fit_offsets, predict_offsets
from quarry.plans import ratings
from quarry.session import run_dir
from quarry.sources.files import write_checked, write_table
from quarry.sources.tables import load_table

MODELS = ("ubcf", "ibcf")
LISTS_AT_ONCE = 4  # models that are learned and judged side by side


def _saved_predictions(spark: SparkSession, store: str, model: str) -> tuple[DataFrame, DataFrame]:
    """A saved model's predictions of the hidden cells, and these cells, from the tables in ``store`` alone."""
    inputs = ratings.RecommenderInputs(spark.read.parquet(f"{store}/split"))
    if model == "ubcf":
        return inputs.predictions("ubcf", wanted=inputs.unknown), inputs.unknown
    items = spark.read.parquet(f"{store}/item_model")
    return cf.ibcf_predict(items, inputs.known, inputs.means, inputs.unknown), inputs.unknown


def saved_evaluation(spark: SparkSession, store: str, model: str) -> DataFrame:
    """Pooled errors and coverage of ``model``, started from the tables that a run saved in ``store``."""
    return cf.accuracy_overall(*_saved_predictions(spark, store, model), model)


def recommender_artifacts_save(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Save the recommender's matrix, split, models and errors; returns each table's name and row count.

    Every table is compared with its source when it is read back. Both
    evaluations then start from the saved tables, and the job fails if they
    score another number of hidden cells than the saved errors have.
    """
    out = out_dir or run_dir(spark, "recommender_artifacts_save")
    rows = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        table, rows[name] = write_checked(df, f"{out}/{name}")
        return table

    matrix = save("matrix", ratings.ratings_cleaning_job(spark, folder))
    inputs = ratings.RecommenderInputs(save("split", cf.split_ratings(matrix)))
    save("user_model", inputs.centered.select("user_id", "isbn", "rating", "mean", "centered"))
    save("item_model", cf.item_similarity(inputs.train))
    errors = {m: save(f"errors_{m}", cf.accuracy_by_user(*_saved_predictions(spark, out, m))) for m in MODELS}
    save("error_comparison", ratings.compare_errors(errors["ubcf"], errors["ibcf"]))
    for model in MODELS:
        scored = saved_evaluation(spark, out, model).first().n_scored
        if scored != rows[f"errors_{model}"]:
            raise RuntimeError(f"{model} scores {scored} cells from the saved tables, not {rows[f'errors_{model}']}")
    return spark.createDataFrame(list(rows.items()), "name string, rows bigint")


def recommendation_hit_rate(spark: SparkSession, folder: str, folds: int = 5, longest: int = 10,
                            good: int = 6) -> DataFrame:
    """How often each model's list holds a book that the reader rated well but the model never saw.

    Every fold hides one cell of each of its test users. A hidden cell rated
    ``good`` or better is a hit at list length n if its book is among the
    user's first n recommendations. All folds are pooled; one row per model and
    list length.
    """
    matrix = ratings.ratings_cleaning_job(spark, folder)
    out = run_dir(spark, "recommendation_hit_rate")
    splits = [write_table(cf.split_ratings(matrix, folds, fold), f"{out}/split-{fold}") for fold in range(folds)]

    def judge(job: tuple[int, str]) -> DataFrame:
        fold, model = job
        inputs = ratings.RecommenderInputs(splits[fold])
        wanted = inputs.unknown.where(F.col("rating") >= good).select("user_id", "isbn")
        ranked = cf.recommend_top_n(inputs.predictions(model), inputs.known, longest)
        found = wanted.join(ranked, ["user_id", "isbn"], "left").agg(
            F.count(F.lit(1)).alias("n_good"),
            F.array(*[F.count(F.when(F.col("rank") <= n, 1)) for n in range(1, longest + 1)]).alias("hits"))
        return write_table(found.select(F.lit(model).alias("model"), "*"), f"{out}/{model}-{fold}")

    # Many of a model's steps are too short for all cores, and no model waits for another.
    with ThreadPoolExecutor(max_workers=LISTS_AT_ONCE) as pool:
        counts = list(pool.map(judge, [(fold, model) for fold in range(folds) for model in MODELS]))
    pooled = (reduce(DataFrame.union, counts).select("model", "n_good", F.posexplode("hits").alias("at", "n_hits"))
              .groupBy("model", (F.col("at") + 1).alias("list_length"))
              .agg(F.sum("n_good").alias("n_good"), F.sum("n_hits").alias("n_hits")))
    return pooled.withColumn("hit_rate", F.when(F.col("n_good") > 0, F.col("n_hits") / F.col("n_good")))


def save_item_model(matrix: DataFrame, store: str) -> None:
    """Learn item neighbours from every cell of a rating matrix and save them, with the matrix's books, in ``store``."""
    cells = cf.center_ratings(matrix.withColumn("role", F.lit(cf.TRAIN)))
    write_table(cf.item_similarity(cells), f"{store}/item_model")
    write_table(matrix.select("isbn").distinct(), f"{store}/model_books")


def recommend_from_saved(cells: DataFrame, store: str, n: int = 10) -> DataFrame:
    """The ``n`` best unrated books for each reader of ``cells``, by the item model saved in ``store``.

    Only ratings of books that the model knows count. A reader's rows depend on
    that reader's ratings alone. ``support`` is the sum of the similarities
    behind a score and breaks its ties, then the isbn does.
    """
    spark = cells.sparkSession
    known = cells.join(spark.read.parquet(f"{store}/model_books"), "isbn", "left_semi")
    known = cf.center_ratings(known.withColumn("role", F.lit(cf.KNOWN)))
    scores = cf.ibcf_scores(spark.read.parquet(f"{store}/item_model"), known, cf.user_means(known), best=n)
    order = Window.partitionBy("user_id").orderBy(F.desc(F.round("prediction", 9)), F.desc(F.round("support", 9)), "isbn")
    ranked = scores.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    return ranked.select("user_id", "rank", "isbn", F.col("prediction").alias("score"), "support")


def new_reader_recommendations(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ten books for every reader whom the cleaning leaves out, from a saved item-based model."""
    out = out_dir or run_dir(spark, "new_reader_recommendations")
    matrix = ratings.ratings_cleaning_job(spark, folder)
    save_item_model(matrix, out)
    cells = ops.rating_matrix(ops.valid_ratings(load_table(spark, folder, "book_ratings")))
    new = cells.join(matrix.select("user_id").distinct(), "user_id", "left_anti")
    new = write_table(new.select("user_id", "isbn", "rating"), f"{out}/new_reader_ratings")
    return write_table(recommend_from_saved(new, out), f"{out}/recommendations")


def rated_isbn_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Every rated isbn with the catalogue book it means, found exactly or after mending its spelling."""
    return ops.resolve_isbns(load_table(spark, folder, "book_ratings"), load_table(spark, folder, "books"))


# ================================================================ reference SQL

RATED_ISBN_RESOLUTION_SQL = r"""
WITH typed AS (SELECT isbn, count(*) AS n_rows FROM book_ratings GROUP BY isbn),
keys AS (SELECT isbn FROM typed UNION SELECT isbn FROM books),
plain AS (SELECT isbn, replace(upper(regexp_replace(isbn, '[^A-Za-z0-9]', '', 'g')), 'O', '0') AS p FROM keys),
short AS (SELECT isbn, CASE WHEN length(p) = 13 AND p LIKE '978%' THEN substr(p, 4) ELSE p END AS p FROM plain),
bodies AS (SELECT isbn, substr(p, 1, 9) AS body FROM short WHERE regexp_full_match(p, '[0-9]{9}.?')),
catalogued AS (
  SELECT isbn, min(kept) AS book_isbn FROM (
    SELECT isbn, CASE WHEN book_title IS NULL OR book_author IS NULL OR publisher IS NULL
                        OR year_of_publication IS NULL THEN isbn
                 ELSE min(isbn) OVER (PARTITION BY book_title, book_author, publisher, year_of_publication)
                 END AS kept FROM books)
  WHERE isbn IS NOT NULL GROUP BY isbn),
mended AS (SELECT body, min(isbn) AS isbn FROM bodies WHERE isbn IN (SELECT isbn FROM books) GROUP BY body)
SELECT t.isbn, CASE WHEN e.isbn IS NOT NULL THEN 'exact' WHEN m.isbn IS NOT NULL THEN 'repaired'
                    ELSE 'unmatched' END AS match,
       c.book_isbn, t.n_rows
FROM typed AS t LEFT JOIN catalogued AS e ON e.isbn = t.isbn
LEFT JOIN bodies AS b ON b.isbn = t.isbn LEFT JOIN mended AS m ON m.body = b.body
LEFT JOIN catalogued AS c ON c.isbn = coalesce(e.isbn, m.isbn)"""

RECOMMENDATION_HIT_RATE_SQL = "WITH lists AS (" + "\nUNION ALL ".join(f"""
SELECT '{model}' AS model, rank FROM (WITH {ratings.split_sql(fold)},
recs AS (SELECT user_id, isbn, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, isbn) AS rank
         FROM {model})
SELECT r.rank FROM unknown AS u LEFT JOIN recs AS r ON r.user_id = u.user_id AND r.isbn = u.isbn WHERE u.rating >= 6)"""
    for model in MODELS for fold in range(5)) + """)
SELECT m.model, CAST(n AS INTEGER) AS list_length, count(l.model) AS n_good,
       count(CASE WHEN l.rank <= n THEN 1 END) AS n_hits,
       CASE WHEN count(l.model) > 0 THEN count(CASE WHEN l.rank <= n THEN 1 END) / count(l.model) END AS hit_rate
FROM (VALUES ('ubcf'), ('ibcf')) AS m(model) CROSS JOIN range(1, 11) AS t(n) LEFT JOIN lists AS l ON l.model = m.model
GROUP BY m.model, n"""

NEW_READER_RECOMMENDATIONS_SQL = "WITH " + ratings.CLEAN_SQL + """,
cells AS (SELECT user_id, isbn, rating - avg(rating) OVER (PARTITION BY user_id) AS c FROM clean),
sims AS (
  SELECT i, j, (1 + dot / norm) / 2 AS sim FROM (
    SELECT a.isbn AS i, b.isbn AS j, sum(a.c * b.c) AS dot, sqrt(sum(a.c * a.c) * sum(b.c * b.c)) AS norm
    FROM cells AS a JOIN cells AS b ON a.user_id = b.user_id AND a.isbn <> b.isbn GROUP BY a.isbn, b.isbn)
  WHERE norm > 0),
model AS (SELECT * FROM sims QUALIFY row_number() OVER (PARTITION BY i ORDER BY round(sim, 9) DESC, j) <= 30),
known AS (
  SELECT user_id, isbn, max(book_rating) AS rating FROM valid
  WHERE user_id NOT IN (SELECT user_id FROM clean) AND isbn IN (SELECT isbn FROM clean) GROUP BY user_id, isbn),
means AS (SELECT user_id, avg(rating) AS mean FROM known GROUP BY user_id),
scored AS (
  SELECT k.user_id, m.i AS isbn, a.mean + sum(m.sim * (k.rating - a.mean)) / sum(m.sim) AS score, sum(m.sim) AS support
  FROM known AS k JOIN means AS a ON a.user_id = k.user_id JOIN model AS m ON m.j = k.isbn
  WHERE NOT EXISTS (SELECT 1 FROM known AS o WHERE o.user_id = k.user_id AND o.isbn = m.i)
  GROUP BY k.user_id, m.i, a.mean HAVING round(sum(m.sim), 9) <> 0)
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS rank, isbn, score, support FROM scored
WINDOW w AS (PARTITION BY user_id ORDER BY round(score, 9) DESC, round(support, 9) DESC, isbn)
QUALIFY row_number() OVER w <= 10"""


def every_reader_rating_predictions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One hidden rating of every reader with two or more, and what a model of all other ratings predicts for it.

    The model covers readers whom the cleaning for the recommenders leaves out.
    Its last reader and book offsets stay under ``out_dir``.
    """
    out = out_dir or run_dir(spark, "every_reader_rating_predictions")
    # With a single fold, every reader with two ratings is a test reader.
    split = write_table(cf.split_ratings(ratings.rating_matrix(spark, folder), k=1), f"{out}/split")
    hidden = F.col("role") == cf.UNKNOWN
    users, items = fit_offsets(split.where(~hidden), lambda name, table: write_table(table, f"{out}/{name}"))
    wanted = split.where(hidden).select("user_id", "isbn", "rating")
    return write_table(predict_offsets(users, items, wanted), f"{out}/predictions")
