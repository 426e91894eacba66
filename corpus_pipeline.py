"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a training corpus.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps.
Its result is written to the shared folder and read back for the next stage,
so a lost executor never costs more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.decontaminate import remove_contaminated
from quarry.llm.frames import stored
from quarry.llm.lines import remove_repeated_lines
from quarry.llm.pieces import encode_and_decode
from quarry.llm.queries import tokenizer_path
from quarry.llm.simhash import remove_near_duplicates
from quarry.llm.toxicity import remove_toxic, train_toxicity
from quarry.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones does not find toxic."""
    return remove_toxic(docs, train_toxicity(docs, load_table(spark, folder, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document has, exactly or nearly."""
    return remove_repeated_lines(docs, size_col="n_chars")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return remove_contaminated(docs, load_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents with their piece ids and the text decoded from them."""
    return encode_and_decode(docs, tokenizer_path())


STAGES = [("toxicity", drop_toxic), ("repeated lines", drop_repeated_lines), ("near duplicates", drop_near_duplicates),
          ("benchmark decontamination", drop_contaminated), ("pieces", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
