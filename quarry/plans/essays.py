"""Essay jobs: profiles to TF-IDF features, a classifier, PCA and clusters.

The feature job chains: corpus (ten essays joined), markup strip, blanking of
short words, tokens, stems, term counts, vocabulary trim (terms in at least
20% of documents and with a total count of at least 20% of N), TF-IDF. The
learned job cross-validates a classification tree that predicts the profile's
sex from the weights, refits the best setting, and reads off the terms the
tree uses; those label-revealing terms are removed and TF-IDF recomputed for
PCA and k-means.

``EssayJob`` holds the chain for one run: steps are lazy DataFrames, and the
steps reused by several later steps (term counts, vocabulary, features) are
written to the run folder once and read back, so the tokenizer, the stemmer
and the joins run once per job rather than once per use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import learn
from quarry.operators import text as ops
from quarry.session import run_dir
from quarry.sources.files import write_checked, write_table
from quarry.sources.tables import SCHEMAS, load_table, spread

KMEANS_KS = (2, 3, 4, 10)
CLASSES = ("f", "m")
DOCS_PER_PARTITION = 3_000  # documents whose token counts a task holds in memory
ARTIFACTS = ("vocabulary", "weights", "folds", "predictions", "reweighted", "pca", "clusters")


class EssayJob:
    """The essay chain over one profiles table, or over the ``profiles`` given, writing into one run folder."""

    def __init__(self, spark: SparkSession, folder: str, out_dir: str | None = None,
                 min_df: float = 0.2, min_tf: float = 0.2, write: bool = True, check: bool = False,
                 profiles: DataFrame | None = None):
        self.spark, self.folder = spark, folder
        self.source = load_table(spark, folder, "profiles") if profiles is None else profiles
        self.min_df, self.min_tf = min_df, min_tf
        self.write, self.check = write, check
        self.artifact_rows: dict[str, int] = {}
        self._out = out_dir

    @property
    def out(self) -> str:
        if self._out is None:
            self._out = run_dir(self.spark, "essays")
        return self._out

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        if self.check and name in ARTIFACTS:
            table, self.artifact_rows[name] = write_checked(df, f"{self.out}/{name}")
            return table
        return write_table(df, f"{self.out}/{name}") if self.write else df

    # -------------------------------------------------------- features
    @cached_property
    def profiles(self) -> DataFrame:
        # Cleaning and tokenizing are regex work per row: use every core even
        # when the profiles arrive in a few files.
        return spread(self.source)

    @cached_property
    def corpus(self) -> DataFrame:
        return ops.essay_corpus(self.profiles)

    @cached_property
    def stripped(self) -> DataFrame:
        return ops.strip_markup(self.corpus)

    @cached_property
    def blanked(self) -> DataFrame:
        return ops.blank_words(self.stripped)

    @cached_property
    def tokens(self) -> DataFrame:
        return ops.tokenize(self.blanked)

    @cached_property
    def partitions(self) -> int:
        """Tasks that count the words of all documents, each those of a bounded number."""
        return max(self.spark.sparkContext.defaultParallelism, -(-self.source.count() // DOCS_PER_PARTITION))

    @cached_property
    def token_counts(self) -> DataFrame:
        # Documents are dealt out by id before they are tokenized. A task then
        # counts a bounded number of whole documents, however large the files
        # are, and the counts need no further shuffle.
        docs = ops.essay_corpus(self.source).repartition(self.partitions, "profile_id")
        # Written once: the distinct-token stemming and the term counts both
        # read it, so the text is tokenized a single time.
        return self._keep("token_counts", ops.token_doc_counts(ops.blank_words(ops.strip_markup(docs))))

    @cached_property
    def stems(self) -> DataFrame:
        # Once written, their size is known: unless there are very many, each task
        # gets all of them and the token counts stay where they are.
        return self._keep("stems", ops.stem_tokens(self.token_counts))

    @cached_property
    def counts(self) -> DataFrame:
        return self._keep("term_counts", ops.term_counts(self.token_counts, self.stems, self.partitions))

    @cached_property
    def n_docs(self) -> int:
        return self.corpus.count()

    @cached_property
    def vocabulary(self) -> DataFrame:
        return self._keep("vocabulary", ops.vocabulary(self.counts, self.n_docs, self.min_df, self.min_tf))

    @cached_property
    def vocab_size(self) -> int:
        return self.vocabulary.count()

    @cached_property
    def weights(self) -> DataFrame:
        return self._keep("weights", ops.tfidf(self.counts, self.vocabulary))

    @cached_property
    def features(self) -> DataFrame:
        vectors = ops.feature_vectors(self.weights, self.vocabulary, self.corpus, self.vocab_size)
        return self._keep("features", vectors)

    @cached_property
    def folds(self) -> DataFrame:
        return self._keep("folds", learn.repeated_folds(self.corpus))

    # -------------------------------------------------------- learning
    @cached_property
    def tree(self) -> learn.TreeCV:
        cv = learn.cross_validate_tree(self.features, self.folds, CLASSES)
        cv.held_out = self._keep("predictions", cv.held_out.where(F.col("setting") == cv.best))
        if self.write:
            cv.model.write().save(f"{self.out}/tree_model")
        return cv

    @cached_property
    def revealing_terms(self) -> DataFrame:
        return learn.important_terms(self.tree.model, self.vocabulary)

    def reweighted(self, drop_terms: list[str] | None = None) -> DataFrame:
        """TF-IDF over the vocabulary without ``drop_terms`` (default: the tree's terms)."""
        if drop_terms is None:
            drop = self.revealing_terms.select("term")
        else:
            drop = self.spark.createDataFrame([(t,) for t in drop_terms], "term string")
        return ops.tfidf(self.counts, self.vocabulary, drop)

    @cached_property
    def reweighted_default(self) -> DataFrame:
        return self._keep("reweighted", self.reweighted().select("profile_id", "term", "weight"))

    @cached_property
    def reweighted_vectors(self) -> DataFrame:
        weights = self.reweighted_default
        rest = (self.vocabulary.join(weights.select("term").distinct(), "term", "left_semi")
                .select("term", (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("index")))
        rest = self._keep("reweighted_vocabulary", rest)
        vectors = ops.feature_vectors(weights, rest, self.corpus, rest.count())
        return self._keep("reweighted_vectors", vectors)

    @cached_property
    def pca(self) -> DataFrame:
        scores, variance = learn.pca_project(self.reweighted_vectors, 2)
        out = scores.select("profile_id", "pc1", "pc2", F.lit(variance[0]).alias("var1"),
                            F.lit(variance[1]).alias("var2"))
        return self._keep("pca", out)

    @cached_property
    def clusters(self) -> DataFrame:
        assigned = learn.kmeans_sweep(self.reweighted_vectors, KMEANS_KS)
        out = assigned.join(self.pca.select("profile_id", "pc1", "pc2"), "profile_id")
        return self._keep("clusters", out.select("profile_id", F.col("k").cast("int"), "cluster", "pc1", "pc2"))


# ================================================================ queries

def essay_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """One document per profile with its label."""
    return EssayJob(spark, folder, write=False).corpus


def essay_markup_strip(spark: SparkSession, folder: str) -> DataFrame:
    """Essay text with the selected markup replaced by spaces."""
    return EssayJob(spark, folder, write=False).stripped.select("profile_id", "text")


def essay_stopword_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Essay text after markup stripping with the fixed short words blanked."""
    return EssayJob(spark, folder, write=False).blanked.select("profile_id", "text")


def essay_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case word tokens per document, English stop words removed."""
    return EssayJob(spark, folder, write=False).tokens


def essay_stems(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct token with its English stem and document count."""
    return EssayJob(spark, folder, write=False).stems


def essay_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each stemmed term per document."""
    return EssayJob(spark, folder, write=False).counts


def essay_vocabulary(spark: SparkSession, folder: str, min_df: float = 0.2, min_tf: float = 0.2) -> DataFrame:
    """Kept terms with document frequency, total count, idf and index."""
    return EssayJob(spark, folder, min_df=min_df, min_tf=min_tf, write=False).vocabulary


def essay_tfidf(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Raw profiles to TF-IDF weights; writes the vocabulary and the weights."""
    job = EssayJob(spark, folder, out_dir or run_dir(spark, "essay_tfidf"))
    return job.weights


def essay_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One dense weight vector and label per document."""
    # Vocabulary and weights both read the term counts, so these are written once.
    job = EssayJob(spark, folder)
    return job.features


def essay_matrix_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Size and sparsity of the document-term matrix before and after the trim."""
    job = EssayJob(spark, folder)
    trimmed = job.counts.join(job.vocabulary.select("term"), "term", "left_semi")
    return (ops.matrix_stats(job.counts, job.n_docs, "raw")
            .unionByName(ops.matrix_stats(trimmed, job.n_docs, "trimmed")))


def essay_repeated_folds(spark: SparkSession, folder: str, k: int = 10, repeats: int = 3,
                         seed: int = 0) -> DataFrame:
    """A reproducible fold per document and repeat."""
    return learn.repeated_folds(EssayJob(spark, folder, write=False).corpus, k, repeats, seed)


def essay_sex_classifier_cv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Cross-validated tree on TF-IDF: confusion shares and held-out accuracy.

    Writes the features, folds, held-out predictions of the chosen setting
    and the refitted tree.
    """
    job = EssayJob(spark, folder, out_dir or run_dir(spark, "essay_sex_classifier_cv"))
    return learn.confusion_matrix(job.tree.held_out, CLASSES)


def label_revealing_terms(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Terms the refitted tree splits on, with their importance."""
    job = EssayJob(spark, folder, out_dir or run_dir(spark, "label_revealing_terms"))
    return job.revealing_terms


def essay_terms_by_sex(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """How widely women and men use each kept term, the most telling terms ranked first."""
    job = EssayJob(spark, folder, out_dir or run_dir(spark, "essay_terms_by_sex"))
    return ops.term_shares(job.counts, job.vocabulary, job.corpus, CLASSES)


def essay_reweighted_tfidf(spark: SparkSession, folder: str, drop_terms: list[str] | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """TF-IDF after removing ``drop_terms`` (default: the label-revealing terms)."""
    job = EssayJob(spark, folder, out_dir or run_dir(spark, "essay_reweighted_tfidf"))
    if drop_terms is None:
        return job.reweighted_default.select("profile_id", "term", "weight")
    return job.reweighted(drop_terms).select("profile_id", "term", "weight")


def essay_pca_projection(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """First two principal component scores of the reweighted vectors, with variance shares."""
    job = EssayJob(spark, folder, out_dir or run_dir(spark, "essay_pca_projection"))
    return job.pca


def essay_kmeans_sweep(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """k-means clusters of the reweighted vectors for k = 2, 3, 4, 10, with PCA coordinates."""
    job = EssayJob(spark, folder, out_dir or run_dir(spark, "essay_kmeans_sweep"))
    return job.clusters


def profile_artifacts_save(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the text jobs, write every table and model, and check each table reads back whole."""
    out = out_dir or run_dir(spark, "profile_artifacts_save")
    job = EssayJob(spark, folder, out, check=True)
    # Each table is written and checked when it is first asked for.
    tables = {"vocabulary": job.vocabulary, "weights": job.weights, "folds": job.folds,
              "predictions": job.tree.held_out, "reweighted": job.reweighted_default,
              "pca": job.pca, "clusters": job.clusters}
    rows = [(name, "table", job.artifact_rows[name]) for name in tables]
    from pyspark.ml.classification import DecisionTreeClassificationModel
    loaded = DecisionTreeClassificationModel.load(f"{out}/tree_model")
    if loaded.toDebugString != job.tree.model.toDebugString:
        raise RuntimeError("tree model does not read back as written")
    rows.append(("tree_model", "model", None))
    return spark.createDataFrame(rows, "name string, kind string, rows bigint")


def describe_clusters(profiles: DataFrame, store: str) -> DataFrame:
    """Size, share of women and mean term weights of the clusters that a text run saved in ``store``.

    One row for each k, cluster and term. ``excess`` is the cluster's mean
    weight minus that of all documents, and ``rank`` orders a cluster's terms
    by it, the most typical first.
    """
    spark = profiles.sparkSession
    clusters = spark.read.parquet(f"{store}/clusters").select("profile_id", "k", "cluster")
    weights = spark.read.parquet(f"{store}/reweighted").select("profile_id", "term", "weight")
    sizes = (clusters.join(profiles.select("profile_id", "sex"), "profile_id").groupBy("k", "cluster")
             .agg(F.count(F.lit(1)).alias("n_docs"),
                  F.avg(F.when(F.col("sex") == "f", 1.0).otherwise(0.0)).alias("share_f")))
    sums = clusters.join(weights, "profile_id").groupBy("k", "cluster", "term").agg(F.sum("weight").alias("total"))
    overall = (sums.groupBy("k", "term").agg(F.sum("total").alias("all_total"))
               .join(sizes.groupBy("k").agg(F.sum("n_docs").alias("all_docs")), "k"))
    mean = F.coalesce("total", F.lit(0.0)) / F.col("n_docs")
    rows = (sizes.join(overall, "k").join(sums, ["k", "cluster", "term"], "left")
            .select("k", "cluster", "term", "n_docs", "share_f", mean.alias("mean_weight"),
                    (mean - F.col("all_total") / F.col("all_docs")).alias("excess")))
    order = Window.partitionBy("k", "cluster").orderBy(F.desc(F.round("excess", 9)), "term")
    return rows.withColumn("rank", F.row_number().over(order).cast("int"))


def essay_cluster_profiles(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Save a text run, then describe its clusters from the saved tables so that they can be named."""
    out = out_dir or run_dir(spark, "essay_cluster_profiles")
    profile_artifacts_save(spark, folder, out)
    return describe_clusters(load_table(spark, folder, "profiles"), out)


def profiles_raw_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Profiles with a usable label (f or m after trim and lower-case), null essays as "".

    Rows with another or no label are written to a quarantine with a reason;
    the normalised profiles are written and returned.
    """
    out = out_dir or run_dir(spark, "profiles_raw_load")
    raw = spark.read.schema(SCHEMAS["profiles"]).parquet(f"{folder.rstrip('/')}/profiles.parquet")
    usable = F.lower(F.trim(F.col("sex"))).isin(*CLASSES)
    bad = raw.where(~usable | F.col("sex").isNull()).withColumn(
        "reason", F.when(F.col("sex").isNull(), F.lit("missing_label")).otherwise(F.lit("unknown_label")))
    write_table(bad, f"{out}/quarantine")
    cols = [F.coalesce(F.col(c), F.lit("")).alias(c) if c in ops.ESSAY_COLUMNS else F.col(c)
            for c in raw.columns]
    return write_table(raw.where(usable).select(*cols), f"{out}/profiles")


def load_profile_export(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Profiles from a headed comma-separated export, every text exactly as it was written.

    Text may hold line breaks, commas and doubled quotes; a missing text is "".
    Records that do not fit the schema are written to a quarantine, with the
    record's text in ``record``.
    """
    out = out_dir or run_dir(spark, "profile_export")
    read = (spark.read.schema(f"{SCHEMAS['profiles']}, record string").option("columnNameOfCorruptRecord", "record")
            .option("header", True).option("multiLine", True).option("lineSep", "\n").option("escape", '"').csv(path))
    parsed = write_table(read, f"{out}/parsed")
    write_table(parsed.where(F.col("record").isNotNull()), f"{out}/quarantine")
    return parsed.where(F.col("record").isNull()).select(*[
        F.coalesce(f.name, F.lit("")).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
        for f in parsed.schema if f.name != "record"])


# ================================================================ reference SQL

ESSAY_CORPUS_SQL = "SELECT profile_id, " + " || ' ' || ".join(
    f"coalesce(essay{i}, '')" for i in range(10)) + " AS text, sex AS label FROM profiles"

ESSAY_MARKUP_STRIP_SQL = ("SELECT profile_id, regexp_replace(" + " || ' ' || ".join(
    f"coalesce(essay{i}, '')" for i in range(10)) + ", '" + ops.MARKUP_PATTERN.replace("'", "''")
    + "', ' ', 'g') AS text FROM profiles")

ESSAY_REPEATED_FOLDS_SQL = """
SELECT profile_id, CAST(r AS INTEGER) AS repeat,
       CAST(CAST(('0x' || substr(md5('0:' || CAST(r AS VARCHAR) || ':' || CAST(profile_id AS VARCHAR)), 1, 8))
                 AS BIGINT) % 10 AS INTEGER) AS fold
FROM profiles, range(1, 4) AS t(r)"""

PROFILES_RAW_LOAD_SQL = "SELECT " + ", ".join(
    [c if not c.startswith("essay") else f"coalesce({c}, '') AS {c}"
     for c in [s.split()[0] for s in SCHEMAS["profiles"].split(", ")]]
) + " FROM profiles WHERE lower(trim(sex)) IN ('f', 'm')"
