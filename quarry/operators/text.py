"""Essay text mining: corpus, cleaning, tokens, stems, counts and TF-IDF.

The cleaning order matters and is kept: markup is stripped, a fixed list of
short words is blanked case-sensitively, the text is split into tokens which
are lower-cased and filtered by the English stop list, tokens are stemmed,
and one-letter stems are dropped. Counting happens on ``(profile_id, term, n)``
rows; a document with no term keeps counting as a document through the
separate corpus table.

Everything runs as built-in Spark expressions except the stemmer, which is
applied once per distinct token (see :func:`stem_tokens`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from pyspark import cloudpickle

from quarry.functions import stemmer

# Ship the stemmer to Python workers inside the pickled UDF, so workers need
# nothing but PySpark installed.
cloudpickle.register_pickle_by_value(stemmer)

ESSAY_COLUMNS = tuple(f"essay{i}" for i in range(10))

# Markup removed by the cleaner, as one case-sensitive alternation: opening
# tags starting with "<a", class attributes, lower-case named entities, line
# feeds, self-closing breaks and closing tags of lower-case letters.
MARKUP_PATTERN = r"""<a[^>]+>|class=["'][^"']+["']|&[a-z]+;|\n|<br ?/>|</[a-z]+ ?>"""

# Short words blanked before tokenizing (case-sensitive, whole words only).
BLANKED_WORDS = ("a", "am", "an", "and", "are", "as", "at", "be", "but", "can", "do", "for",
                 "have", "i", "i'm", "if", "in", "is", "it", "like", "love", "my", "of", "on",
                 "or", "so", "that", "the", "to", "with", "you")

# The Snowball project's English stop list (175 words), in its published order.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "would",
    "should", "could", "ought", "i'm", "you're", "he's", "she's", "it's", "we're", "they're",
    "i've", "you've", "we've", "they've", "i'd", "you'd", "he'd", "she'd", "we'd", "they'd",
    "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "isn't", "aren't", "wasn't",
    "weren't", "hasn't", "haven't", "hadn't", "doesn't", "don't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "can't", "cannot", "couldn't", "mustn't", "let's",
    "that's", "who's", "what's", "here's", "there's", "when's", "where's", "why's", "how's",
    "a", "an", "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at",
    "by", "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "will",
)

# A word character is a Unicode letter, a decimal digit or an underscore.
WORD_CHAR = r"[\p{L}\p{Nd}_]"

# A token is a maximal run of letters, marks and decimal digits, joined across single
# inner apostrophes (straight or curly) and hyphens.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}]+(?:['’-][\p{L}\p{M}\p{Nd}]+)*"

# Stems of a single ASCII letter carry no meaning and are dropped.
ONE_LETTER = r"^[a-z]\z"


def blank_pattern(words=BLANKED_WORDS) -> str:
    """Whole-word alternation; longer words first so "i'm" wins over "i"."""
    alts = "|".join(sorted(words, key=lambda w: (-len(w), w)))
    return f"(?<!{WORD_CHAR})(?:{alts})(?!{WORD_CHAR})"


def essay_corpus(profiles: DataFrame, columns=ESSAY_COLUMNS, id_col: str = "profile_id",
                 label_col: str = "sex") -> DataFrame:
    """One document per profile: the essays joined by single spaces (null as empty)."""
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in columns])
    return profiles.select(F.col(id_col).alias("profile_id"), text.alias("text"),
                           F.col(label_col).alias("label"))


def strip_markup(docs: DataFrame, pattern: str = MARKUP_PATTERN) -> DataFrame:
    """Replace every markup match with one space, in one left-to-right pass."""
    return docs.withColumn("text", F.regexp_replace("text", pattern, " "))


def blank_words(docs: DataFrame, words=BLANKED_WORDS) -> DataFrame:
    """Replace each whole-word occurrence of ``words`` with one space (case-sensitive)."""
    return docs.withColumn("text", F.regexp_replace("text", blank_pattern(words), " "))


def _raw_tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def _is_word(token: Column) -> Column:
    return token.rlike(r"\p{L}")


def _not_stop_word(token: Column, stop_words) -> Column:
    # A long literal list is planned as a hash-set lookup (InSet), not a scan.
    return ~token.isin(*sorted(set(stop_words)))


def tokenize(docs: DataFrame, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """``(profile_id, tokens)``: lower-case tokens with a letter, stop words removed, in text order."""
    tokens = F.filter(_raw_tokens(F.col("text")), _is_word)
    tokens = F.transform(tokens, F.lower)
    tokens = F.filter(tokens, lambda t: _not_stop_word(t, stop_words))
    return docs.select("profile_id", tokens.alias("tokens"))


def token_rows(docs: DataFrame, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """``(profile_id, token)``, one row per kept token occurrence.

    The same tokens as :func:`tokenize`, produced by exploding the raw matches
    and filtering rows, which keeps the work in plain row expressions instead
    of per-element array lambdas.
    """
    raw = docs.select("profile_id", F.explode(_raw_tokens(F.col("text"))).alias("token"))
    lowered = raw.where(_is_word(F.col("token"))).select("profile_id", F.lower("token").alias("token"))
    return lowered.where(_not_stop_word(F.col("token"), stop_words))


# Vectorised Porter2 stemming of a batch of distinct tokens. Declared
# nondeterministic only so the optimizer keeps it where it is written: a filter
# on the stem would otherwise be pushed below the distinct-token aggregate and
# run the Python stemmer on every token occurrence instead of once per token.
stem_udf = pandas_udf(stemmer.stem_series, StringType()).asNondeterministic()


def token_doc_counts(docs: DataFrame, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Occurrences of each token per document: ``(profile_id, token, n)``, from cleaned text."""
    return (token_rows(docs, stop_words)
            .groupBy("profile_id", "token").agg(F.count(F.lit(1)).alias("n")))


def stem_tokens(token_counts: DataFrame) -> DataFrame:
    """``(token, stem, n_docs)`` for every distinct token.

    The distinct tokens are found by a shuffle first, so each token is stemmed
    exactly once, in Arrow batches, whatever the corpus size.
    """
    distinct = token_counts.groupBy("token").agg(F.count(F.lit(1)).alias("n_docs"))
    return distinct.select("token", stem_udf("token").alias("stem"), F.col("n_docs").cast("bigint"))


def term_counts(token_counts: DataFrame, stems: DataFrame, partitions: int | None = None) -> DataFrame:
    """Bag of stemmed terms: ``(profile_id, term, n)``, one-letter stems dropped.

    With ``partitions``, the documents are dealt out over that many tasks before
    their terms are summed up, so the number bounds what a task holds. Few tokens
    of a document share a stem, so summing them up any earlier would save nothing.
    """
    joined = token_counts.join(stems.select("token", "stem"), "token").where(~F.col("stem").rlike(ONE_LETTER))
    terms = joined.select("profile_id", F.col("stem").alias("term"), "n")
    if partitions:
        terms = terms.repartition(partitions, "profile_id")
    return terms.groupBy("profile_id", "term").agg(F.sum("n").cast("bigint").alias("n"))


def vocabulary(counts: DataFrame, n_docs: int, min_df: float = 0.2,
               min_tf: float = 0.2) -> DataFrame:
    """Terms with ``df >= min_df * N`` and ``tf >= min_tf * N``, their idf and index.

    ``idf = log10(N / df)`` (unsmoothed); ``index`` is the 0-based position in
    code-point order of the kept terms. The kept vocabulary is small (at most
    the average number of distinct terms per document divided by ``min_df``),
    so numbering it in one ordered window is cheap.
    """
    n = F.lit(n_docs)
    stats = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("n").alias("tf"))
    kept = stats.where((F.col("df") >= F.lit(min_df) * n) & (F.col("tf") >= F.lit(min_tf) * n))
    return kept.select("term", F.col("df").cast("bigint"), F.col("tf").cast("bigint"),
                       F.log10(n / F.col("df")).alias("idf"),
                       (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("index"))


def fold_vocabularies(counts: DataFrame, folds: DataFrame, min_df: float = 0.2, min_tf: float = 0.2) -> DataFrame:
    """``(repeat, fold, n_docs, terms, idf)``: each fold's :func:`vocabulary` without its own documents.

    ``n_docs`` counts the documents of the fold. Every term is counted once for
    each fold; what the other documents hold is the total less the fold's own
    counts, so no fold reads the corpus again. ``terms`` are in code-point order.
    """
    sizes = folds.groupBy("repeat", "fold").agg(F.count(F.lit(1)).alias("n_docs"))
    sizes = sizes.withColumn("n", F.sum("n_docs").over(Window.partitionBy("repeat")) - F.col("n_docs"))
    own = (counts.join(folds, "profile_id").groupBy("repeat", "fold", "term")
           .agg(F.count(F.lit(1)).alias("own_df"), F.sum("n").alias("own_tf")))
    total = own.groupBy("repeat", "term").agg(F.sum("own_df").alias("df"), F.sum("own_tf").alias("tf"))
    # A term may be missing from a fold, so the totals are laid out over all folds of their repeat.
    every = total.join(sizes.groupBy("repeat").agg(F.collect_list(F.struct("fold", "n")).alias("folds")), "repeat")
    every = every.select("repeat", "term", "df", "tf", F.explode("folds").alias("f")).select("*", "f.*")
    rest = every.where(F.col("df") >= F.lit(min_df) * F.col("n")).join(own, ["repeat", "fold", "term"], "left").select(
        "repeat", "fold", "term", "n", (F.col("df") - F.coalesce("own_df", F.lit(0))).alias("df"),
        (F.col("tf") - F.coalesce("own_tf", F.lit(0))).alias("tf"))
    kept = rest.where((F.col("df") >= F.lit(min_df) * F.col("n")) & (F.col("tf") >= F.lit(min_tf) * F.col("n")) & (F.col("df") > 0))
    listed = kept.groupBy("repeat", "fold").agg(
        F.array_sort(F.collect_list(F.struct("term", F.log10(F.col("n") / F.col("df")).alias("idf")))).alias("kept"))
    return sizes.join(listed, ["repeat", "fold"], "left").select(
        "repeat", "fold", "n_docs", F.coalesce("kept.term", F.array().cast("array<string>")).alias("terms"),
        F.coalesce("kept.idf", F.array().cast("array<double>")).alias("idf"))


def tfidf(counts: DataFrame, vocab: DataFrame, drop_terms: DataFrame | None = None) -> DataFrame:
    """``weight = n / (total + 1) * idf`` over kept terms; total re-summed per document.

    The terms of ``drop_terms`` (a one-column ``term`` table) do not count,
    leaving idf unchanged. They are taken out of the vocabulary, which is small,
    so the counts are not sorted for them. The vocabulary is joined by broadcast
    when its measured size allows (adaptive execution decides at runtime).
    """
    if drop_terms is not None:
        vocab = vocab.join(drop_terms.select("term"), "term", "left_anti")
    kept = counts.join(vocab.select("term", "idf"), "term")
    totals = kept.groupBy("profile_id").agg(F.sum("n").alias("_total"))
    return (kept.join(totals, "profile_id")
            .select("profile_id", "term", "n",
                    (F.col("n") / (F.col("_total") + 1) * F.col("idf")).alias("weight")))


def term_shares(counts: DataFrame, vocab: DataFrame, docs: DataFrame, labels: tuple[str, str]) -> DataFrame:
    """How widely the documents of two labels use each kept term, however often each repeats it.

    Documents without any term count in the shares, documents with other
    labels do not. ``rank`` orders the terms by the size of the difference,
    rounded to 9 decimals, then by term. Without documents of either label
    there are no rows.
    """
    labelled = docs.where(F.col("label").isin(*labels)).select("profile_id", "label")
    sizes = dict(labelled.groupBy("label").count().collect())
    of = [F.count(F.when(F.col("label") == name, 1)) / F.lit(sizes.get(name)) for name in labels]
    used = (counts.where("n > 0").join(vocab.select("term"), "term").join(labelled, "profile_id")
            .groupBy("term").agg(*[share.alias(f"share_{name}") for share, name in zip(of, labels)]))
    shares = [F.coalesce(f"share_{name}", F.lit(0.0)).alias(f"share_{name}") for name in labels]
    every = vocab.select("term").where(F.lit(len(sizes) == 2)).join(used, "term", "left").select("term", *shares)
    difference = F.col(f"share_{labels[0]}") - F.col(f"share_{labels[1]}")
    rounded = F.round("difference", 9)
    more = F.when(rounded > 0, labels[0]).when(rounded < 0, labels[1]).otherwise("both")
    place = F.row_number().over(Window.orderBy(F.abs(rounded).desc(), "term"))
    return every.withColumn("difference", difference).select(
        "*", more.alias("used_more_by"), place.cast("int").alias("rank"))


def feature_vectors(weights: DataFrame, vocab: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """One dense ``array<double>`` of length ``size`` per document; absent terms are 0.

    Each document gathers at most ``size`` (term index, weight) pairs, a bound
    set by the vocabulary, then scatters them into a zero array.
    """
    indexed = weights.join(vocab.select("term", "index"), "term")
    sparse = indexed.groupBy("profile_id").agg(
        F.map_from_entries(F.collect_list(F.struct("index", "weight"))).alias("_m"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                        lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0.0)))
    if size == 0:
        dense = F.array().cast("array<double>")
    return (docs.select("profile_id", "label").join(sparse, "profile_id", "left")
            .select("profile_id", "label", dense.alias("features")))


def matrix_stats(counts: DataFrame, n_docs: int, stage: str) -> DataFrame:
    """``(stage, n_docs, n_terms, n_cells, sparsity)`` of a document-term table."""
    n = F.lit(n_docs)
    agg = counts.where(F.col("n") >= 1).agg(F.countDistinct("term").alias("n_terms"),
                                            F.count(F.lit(1)).alias("n_cells"))
    return agg.select(F.lit(stage).alias("stage"), n.cast("bigint").alias("n_docs"),
                      F.col("n_terms").cast("bigint"), F.col("n_cells").cast("bigint"),
                      F.when(F.col("n_terms") > 0, 1 - F.col("n_cells") / (n * F.col("n_terms")))
                      .alias("sparsity"))
