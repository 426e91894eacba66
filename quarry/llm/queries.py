"""The corpus operators applied to whole tables: each function takes ``(spark, folder)``.

The folder holds the tables ``documents``, ``benchmark``, ``labels``, ``pages``
and ``embeddings``. The tokenizer file is found through TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, filter_audit, language_model, lines, neighbours, personal, pieces, quality
from quarry.llm import simhash, substrings, toxicity, urlfilter
from quarry.sources.tables import load_table, load_tables

PIECE_FILE = "piece_bpe_32k.model"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    return decontaminate.contamination_report(*load_tables(spark, folder, "documents", "benchmark"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines.repeated_line_report(load_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return simhash.near_duplicate_report(load_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, its piece ids, and the text that they decode to."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    return pieces.encode_and_decode(docs, tokenizer_path()).select("doc_id", "pieces", "decoded")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_scores(*load_tables(spark, folder, "documents", "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    return substrings.repeated_passage_report(load_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return urlfilter.judge_urls(load_table(spark, folder, "pages"), urlfilter.page_rules(spark))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    return neighbours.nearest_neighbours(load_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity.toxicity_scores(*load_tables(spark, folder, "documents", "labels"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    return language_model.language_model_scores(load_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    return personal.personal_data_report(load_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return filter_audit.filter_interaction_report(*load_tables(spark, folder, "documents", "labels"))
