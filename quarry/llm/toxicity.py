"""Toxicity by non-negative positive-unlabelled learning.

Only documents confirmed as toxic are labelled examples; all other text is
unlabelled and holds toxic documents too, at the rate of the class prior. The
risk of calling clean text toxic is therefore estimated from unlabelled text
minus what its toxic share contributes, and kept from falling below zero
(Kiryo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from quarry.llm.frames import free_name, hashed_sample, held_out, stored
from quarry.llm.textarrays import ALPHANUMERIC, word_slices


@F.arrow_udf(ArrayType(LongType()))
def distinct_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Hashes of the distinct words of each text."""
    for texts in batches:
        found, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part in word_slices(texts, ALPHANUMERIC):
            doc, word = np.unique(np.rec.fromarrays([part.documents(), part.hashes().view(np.int64)]).view(
                [("doc", np.int64), ("word", np.int64)])).view(np.int64).reshape(-1, 2).T
            found.append(word)
            sizes.append(np.bincount(doc, minlength=len(part.first) - 1))
        offsets = np.cumsum(np.concatenate([[0], *sizes]))
        yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found)))


@dataclass
class ToxicityModel:
    """A logistic classifier over the presence of chosen words (sorted hashes)."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def presence(self, hashes: np.ndarray, documents: np.ndarray, n_documents: int) -> np.ndarray:
        """Which document holds which of the chosen words."""
        held = np.zeros((n_documents, len(self.words)), bool)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = self.words[at] == hashes
            held[documents[known], at[known]] = True
        return held


def fit_positive_unlabelled(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600,
                            rate: float = 0.05, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier that minimise the non-negative positive-unlabelled risk."""
    x = np.concatenate([toxic, unlabelled]).astype(np.float32)
    x = np.concatenate([x, np.ones((len(x), 1), np.float32)], axis=1)
    n = len(toxic)
    w = np.zeros(x.shape[1], np.float32)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = np.clip(x @ w, -30, 30)
        p = 1 / (1 + np.exp(-z))
        # Logistic losses: log(1 + exp(-z)) for "toxic", log(1 + exp(z)) for "clean".
        clean_risk = np.logaddexp(0, z[n:]).mean() - prior * np.logaddexp(0, z[:n]).mean()
        slope = np.concatenate([-prior * p[:n] / n, p[n:] / (len(x) - n)])
        if clean_risk >= 0:
            slope[:n] -= prior * (1 - p[:n]) / n
        else:
            slope = -slope
        gradient = slope @ x + decay * w
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        w -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, most_toxic: int = 10_000,
                   most_unlabelled: int = 20_000, n_words: int = 256,
                   certainty: float = 4.5) -> ToxicityModel:
    """Fit on documents outside the held-out fold.

    Bounded samples, chosen by a hash of the id, are used for the fit: about
    ``most_toxic`` confirmed toxic documents and ``most_unlabelled`` others.
    The ``n_words`` words whose presence tells the two samples apart best are
    the features, if their shares differ by ``certainty`` standard errors or
    more. The class prior is the toxic share of the labelled documents.
    Without any toxic example every text scores 0.
    """
    known = (labels.where(~held_out("doc_id", folds, fold) & F.col("toxic").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    n_known, n_toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n_toxic:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), -30.0)
    prior = min(max(n_toxic / n_known, 1e-4), 0.5)
    ids = docs.where(~held_out("doc_id", folds, fold) & F.col("doc_id").isNotNull()).select("doc_id", "text")
    toxic = hashed_sample(known.where("toxic = 1"), F.col("doc_id"), most_toxic, n_toxic).select("doc_id")
    # The sample of ids has a fixed bound, so it travels to the texts, which are not shuffled.
    toxic = ids.join(F.broadcast(toxic), "doc_id", "left_semi").select(F.lit(1).alias("toxic"), "text")
    others = hashed_sample(ids, F.col("doc_id"), most_unlabelled, ids.count()).select(F.lit(0).alias("toxic"), "text")
    sample = stored(toxic.union(others).select("toxic", distinct_words("text").alias("words")), "toxicity")
    sizes = dict(sample.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), float(np.log(prior / (1 - prior))))
    in_toxic, in_others = F.col("n_toxic") / sizes[1], F.col("n_others") / sizes[0]
    # How far apart the word's two shares are, in standard errors of the difference.
    pooled = (F.col("n_toxic") + F.col("n_others") + 1) / (sizes[0] + sizes[1])
    error = F.sqrt(pooled * (1 / sizes[0] + 1 / sizes[1]))
    apart = F.abs(in_toxic - in_others) / error
    best = (sample.select("toxic", F.explode("words").alias("word")).groupBy("word")
            .agg(F.sum("toxic").alias("n_toxic"), F.sum(1 - F.col("toxic")).alias("n_others"))
            .where(apart >= certainty).orderBy(apart.desc(), "word").limit(n_words).select("word").toArrow())
    model = ToxicityModel(np.sort(best["word"].to_numpy()), np.zeros(best.num_rows, np.float32), 0.0)
    chosen = F.filter("words", lambda w: w.isin(model.words.tolist()))
    rows = sample.select("toxic", chosen.alias("words")).toArrow()
    words = rows["words"].combine_chunks()
    doc = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))
    held = model.presence(words.flatten().to_numpy(), doc, len(words))
    is_toxic = rows["toxic"].to_numpy() == 1
    model.weights, model.bias = fit_positive_unlabelled(held[is_toxic], held[~is_toxic], prior)
    return model


def toxicity_column(docs: DataFrame, model: ToxicityModel, text_col: str = "text"):
    """The probability that a text is toxic; null and empty texts get that of a text without any known word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            out = [np.zeros(0)]
            for part in word_slices(texts, ALPHANUMERIC):
                held = model.presence(part.hashes().view(np.int64), part.documents(), len(part.first) - 1)
                out.append(1 / (1 + np.exp(-np.clip(held @ model.weights.astype(float) + model.bias, -500, 500))))
            yield pa.array(np.concatenate(out))
    return score(F.col(text_col))


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, columns unchanged."""
    name = free_name(docs, "toxicity")
    return docs.withColumn(name, toxicity_column(docs, model)).where(F.col(name) < threshold).drop(name)


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per document: doc_id, held_out (not used for training), score (0 to 1) and predicted (1 from ``threshold``)."""
    model = train_toxicity(docs, labels)
    return (docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"),
                        toxicity_column(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
