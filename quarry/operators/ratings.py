"""Profiling and cleaning of rating tables.

Ratings are ``(user_id, isbn, book_rating)`` rows; readers and books are the
user and item dimensions. Every count aggregates the ratings by key *before*
any join, so the join touches one row per key instead of every rating row, and
heavy keys (one reader may hold a large share of all rows) are collapsed by the
map-side partial aggregation instead of landing whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An item key is one or more ASCII letters or digits and nothing else. \z is
# the true end of input, so a trailing line feed fails.
ITEM_KEY_PATTERN = r"^[A-Za-z0-9]+\z"

# The four catalogue columns that identify one edition group.
EDITION_KEYS = ("book_title", "book_author", "publisher", "year_of_publication")


# ---------------------------------------------------------------- profiling

def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``(table_name, n)`` with every row counted."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_counts(facts: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per key value, with partial (map-side) aggregation."""
    return facts.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def frequency_histogram(facts: DataFrame, key: str, members: DataFrame | None = None,
                        member_key: str | None = None) -> DataFrame:
    """How many keys occur exactly N times: ``(num_ratings, bin_size)``.

    With ``members`` only keys present there count (an inner join on the key);
    the join is applied to the per-key counts, which is equivalent and far
    smaller than joining every fact row.
    """
    counts = key_counts(facts, key, "num_ratings")
    if members is not None:
        mk = member_key or key
        counts = counts.join(members.select(F.col(mk).alias(key)), key, "left_semi")
    return (counts.groupBy("num_ratings").agg(F.count(F.lit(1)).alias("bin_size"))
            .select(F.col("num_ratings").cast("bigint"), F.col("bin_size").cast("bigint")))


def ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank`` column.

    ``orderBy().limit()`` plans as a global top-k (each task keeps only its
    best ``n``), so only ``n`` rows per task reach the final sort.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_rated_items(ratings: DataFrame, books: DataFrame, n: int = 10) -> DataFrame:
    """Catalogued books with the most non-null ratings (by count, not score)."""
    counts = ratings.groupBy("isbn").agg(F.count("book_rating").alias("n"))
    catalogued = counts.join(books.select("isbn", "book_title"), "isbn", "inner")
    top = ranked_top(catalogued, [F.desc("n"), F.asc("isbn")], n)
    return top.select("rank", "isbn", "book_title", F.col("n").cast("bigint"))


def top_active_users(ratings: DataFrame, n: int = 10) -> DataFrame:
    """Users with the most rating rows, all rows counted; ``name`` is the user id."""
    counts = key_counts(ratings, "user_id")
    top = ranked_top(counts, [F.desc("n"), F.asc("user_id")], n)
    return top.select("rank", F.col("user_id").alias("name"), F.col("n").cast("bigint"))


def approx_distinct_keys(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of raters and isbns in one pass.

    Memory per task is fixed by ``rsd``, whatever the data size; the estimate
    is deterministic for given data.
    """
    agg = ratings.agg(F.approx_count_distinct("user_id", rsd).alias("user"),
                      F.approx_count_distinct("isbn", rsd).alias("isbn"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("user").alias("kind"), F.col("user").cast("bigint").alias("n_approx")),
        F.struct(F.lit("isbn").alias("kind"), F.col("isbn").cast("bigint").alias("n_approx")),
    )).alias("r")).select("r.*")


def referenced_entities(ratings: DataFrame, readers: DataFrame, books: DataFrame) -> DataFrame:
    """Readers and books with at least one row in the (unfiltered) ratings.

    ``(kind, key, n)``: kind 'user' keyed by the decimal user id, kind 'book'
    keyed by the isbn as typed; n is the number of matching rating rows.
    """
    users = (key_counts(ratings, "user_id")
             .join(readers.select("user_id"), "user_id", "left_semi")
             .select(F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("key"), "n"))
    items = (key_counts(ratings, "isbn")
             .join(books.select("isbn"), "isbn", "left_semi")
             .select(F.lit("book").alias("kind"), F.col("isbn").alias("key"), "n"))
    return users.unionByName(items).select("kind", "key", F.col("n").cast("bigint"))


# ---------------------------------------------------------------- cleaning

def rating_problem(rating: str = "book_rating", key: str = "isbn",
                   lo: int = 0, hi: int = 10) -> Column:
    """Why a rating row is invalid, or null when it is valid.

    Valid rows have ``lo < rating <= hi`` and a well-formed item key.
    """
    r, k = F.col(rating), F.col(key)
    return (F.when(r.isNull(), F.lit("rating_null"))
            .when((r <= lo) | (r > hi), F.lit("rating_out_of_range"))
            .when(k.isNull() | ~k.rlike(ITEM_KEY_PATTERN), F.lit("malformed_isbn")))


def valid_ratings(ratings: DataFrame, lo: int = 0, hi: int = 10) -> DataFrame:
    """Explicit ratings with well-formed keys; repeats are kept."""
    return (ratings.where(rating_problem(lo=lo, hi=hi).isNull())
            .select("user_id", "isbn", "book_rating"))


def rejected_ratings(ratings: DataFrame, lo: int = 0, hi: int = 10) -> DataFrame:
    """The complement of :func:`valid_ratings`, each row with its ``reason``."""
    return (ratings.withColumn("reason", rating_problem(lo=lo, hi=hi))
            .where(F.col("reason").isNotNull()))


def keys_by_support(facts: DataFrame, key: str, above: int, below: int | None = None) -> DataFrame:
    """Keys whose row count n satisfies ``above < n`` (and ``n < below``): ``(key, n)``."""
    counts = key_counts(facts, key)
    cond = F.col("n") > above
    if below is not None:
        cond = cond & (F.col("n") < below)
    return counts.where(cond).select(key, F.col("n").cast("bigint"))


def dense_ratings(valid: DataFrame, item_min: int = 30, user_min: int = 30,
                  user_max: int = 300) -> DataFrame:
    """Valid ratings whose user and item both pass the support bands, in one pass.

    Both key lists come from the same input once; there is no iteration to a
    fixed point, so survivors may end up below a bound. Semi-joins keep the
    rating rows unchanged; adaptive execution broadcasts a key list when its
    measured size is small and otherwise uses a shuffle join, splitting skewed
    partitions.
    """
    users = keys_by_support(valid, "user_id", user_min, user_max).select("user_id")
    items = keys_by_support(valid, "isbn", item_min).select("isbn")
    return (valid.join(users, "user_id", "left_semi")
            .join(items, "isbn", "left_semi")
            .select("user_id", "isbn", "book_rating"))


def dedupe_items(books: DataFrame, keys: tuple[str, ...] = EDITION_KEYS,
                 id_col: str = "isbn") -> DataFrame:
    """One catalogue row per edition group, the row with the smallest id.

    Rows with a null in any key are dropped. Strings compare by code point, so
    ``min`` over a struct led by the id picks the smallest-id row whole.
    ``n_editions`` counts the group's rows.
    """
    others = [c for c in books.columns if c != id_col and c not in keys]
    row = F.struct(F.col(id_col), *[F.col(c) for c in keys + tuple(others)])
    grouped = (books.dropna(subset=list(keys)).groupBy(*keys)
               .agg(F.min(row).alias("r"), F.count(F.lit(1)).alias("n_editions")))
    return grouped.select("r.*", F.col("n_editions").cast("bigint"))


def isbn_body(isbn: Column) -> Column:
    """The nine digits that identify a book in an isbn, however it was typed; null if there are none.

    Separators, letter case, the letter O for a zero, the prefix 978 of the
    long form and the check character do not matter.
    """
    plain = F.translate(F.upper(F.regexp_replace(isbn, "[^A-Za-z0-9]", "")), "O", "0")
    short = F.when((F.length(plain) == 13) & plain.startswith("978"), F.substring(plain, 4, 10)).otherwise(plain)
    return F.when(short.rlike(r"^[0-9]{9}.?\z"), F.substring(short, 1, 9))


def resolve_isbns(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """``(isbn, match, book_isbn, n_rows)`` for every distinct rated isbn, a null one included.

    ``match`` is 'exact' for a catalogued isbn, 'repaired' if a catalogued one
    has the same body (the smallest such), else 'unmatched'. ``book_isbn`` is
    the edition that :func:`dedupe_items` keeps for the matched book, or the
    matched isbn itself if its catalogue row is incomplete.
    """
    books = books.where(F.col("isbn").isNotNull())
    kept = dedupe_items(books).select(F.col("isbn").alias("kept"), *EDITION_KEYS)
    catalogue = (books.join(kept, list(EDITION_KEYS), "left").groupBy("isbn")
                 .agg(F.min(F.coalesce("kept", "isbn")).alias("exact")))
    mended = (catalogue.withColumn("body", isbn_body(F.col("isbn"))).where(F.col("body").isNotNull())
              .groupBy("body").agg(F.min(F.struct("isbn", "exact")).alias("book")).select("body", "book.exact")
              .withColumnRenamed("exact", "repaired"))
    # An isbn without a body joins under its own text, which is no body, so such rows do not meet in one task.
    typed = key_counts(ratings, "isbn", "n_rows").withColumn("body", F.coalesce(isbn_body(F.col("isbn")), "isbn"))
    match = (F.when(F.col("exact").isNotNull(), "exact").when(F.col("repaired").isNotNull(), "repaired")
             .otherwise("unmatched"))
    return (typed.join(catalogue, "isbn", "left").join(mended, "body", "left")
            .select("isbn", match.alias("match"), F.coalesce("exact", "repaired").alias("book_isbn"), "n_rows"))


def referenced(dim: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Dimension rows with at least one fact row; distinct keys are found first."""
    return dim.join(facts.select(key).distinct(), key, "left_semi")


def rating_matrix(ratings: DataFrame, user: str = "user_id", item: str = "isbn",
                  rating: str = "book_rating") -> DataFrame:
    """One cell per (user, item): the highest rating and the number of rows."""
    return (ratings.groupBy(user, item)
            .agg(F.max(rating).cast("int").alias("rating"),
                 F.count(F.lit(1)).alias("n_rows")))


def enforce_references(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Ratings whose user and item are both present in the cleaned dimensions."""
    return (ratings.join(users.select("user_id"), "user_id", "left_semi")
            .join(items.select("isbn"), "isbn", "left_semi"))


def matrix_stats(cells: DataFrame, stage: str, user: str = "user_id",
                 item: str = "isbn") -> DataFrame:
    """``(stage, n_users, n_items, n_cells, sparsity)`` of a rating matrix."""
    pairs = cells.select(user, item).distinct()
    agg = pairs.agg(F.countDistinct(user).alias("n_users"),
                    F.countDistinct(item).alias("n_items"),
                    F.count(F.lit(1)).alias("n_cells"))
    denom = F.col("n_users") * F.col("n_items")
    return agg.select(F.lit(stage).alias("stage"), "n_users", "n_items", "n_cells",
                      F.when(denom > 0, 1 - F.col("n_cells") / denom).alias("sparsity"))


def merge_matrix(*cells: DataFrame) -> DataFrame:
    """Merge cells ``(user_id, isbn, rating, n_rows)`` of one or more matrices.

    A pair that occurs again keeps the higher rating and adds the row counts.
    """
    return (reduce(DataFrame.unionByName, cells).groupBy("user_id", "isbn")
            .agg(F.max("rating").cast("int").alias("rating"),
                 F.sum("n_rows").cast("bigint").alias("n_rows")))
