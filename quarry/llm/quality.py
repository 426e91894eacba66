"""Document quality from text statistics, by kernel ridge regression on random Fourier features.

Random cosine features approximate a Gaussian kernel over about a dozen
statistics of each text. Every partition adds up its share of the normal
equations, so the fit needs their sum only, and isotonic regression on labelled
documents left out of the fit turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from quarry.llm.frames import hashed_sample, held_out, stored
from quarry.llm.textarrays import NOT_SPACE, Words, find_words, mix, run_hashes, text_slices

# Byte classes whose shares are statistics: A-Z, digits, ASCII signs, and bytes of other characters.
_CLASSES = np.array([1 if 0x41 <= b <= 0x5A else 2 if 0x30 <= b <= 0x39 else 4 if b >= 0x80 else
                     0 if b <= 0x20 or 0x61 <= b <= 0x7A else 3 for b in range(256)], np.uint8)
_NOT_BREAK = np.arange(256) != 0x0A


def _distinct_share(hashes: np.ndarray, doc: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Distinct values per value in each document (1 where there are none)."""
    own = mix(hashes + doc.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    distinct = np.bincount(doc[np.unique(own, return_index=True)[1]], minlength=len(n))
    return np.where(n > 0, distinct / np.maximum(n, 1), 1.0)


def text_statistics(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics for each text of a slice."""
    n_docs = len(offsets) - 1
    size = np.diff(offsets)
    doc_of_byte = np.repeat(np.arange(n_docs), size)
    kinds = np.bincount(doc_of_byte * 5 + _CLASSES[text], minlength=n_docs * 5).reshape(-1, 5)[:, 1:]
    words, lines = find_words(text, offsets, NOT_SPACE), find_words(text, offsets, _NOT_BREAK)
    n, n_lines = np.diff(words.first), np.diff(lines.first)
    doc, hashes = words.documents(), words.hashes()
    runs = run_hashes(hashes, 3)
    inside = doc[:len(runs)] == doc[2:] if len(runs) else np.zeros(0, bool)
    length = np.bincount(doc, words.ends - words.starts, n_docs)
    square = np.bincount(doc, (words.ends - words.starts) ** 2.0, n_docs)
    mean = length / np.maximum(n, 1)
    return np.column_stack([
        np.log1p(n), np.log1p(mean), np.log1p(np.sqrt(np.maximum(square / np.maximum(n, 1) - mean**2, 0))),
        np.sqrt(kinds / np.maximum(size, 1)[:, None]),
        _distinct_share(hashes, doc, n),
        _distinct_share(runs[inside], doc[:len(runs)][inside], np.maximum(n - 2, 0)),
        _distinct_share(lines.hashes(), lines.documents(), n_lines),
        np.log1p(n / np.maximum(n_lines, 1)),
        _sign_words(words, n),
    ])


def _sign_words(words: Words, n: np.ndarray) -> np.ndarray:
    """Share of words whose last byte is a sign."""
    last = _CLASSES[words.text[words.ends - 1]] == 3
    return np.bincount(words.documents(), last, len(n)) / np.maximum(n, 1)


@F.arrow_udf(ArrayType(DoubleType()))
def statistics_column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        rows = [text_statistics(*part) for part in text_slices(texts)]
        flat = np.concatenate(rows) if rows else np.zeros((0, 1))
        yield pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * flat.shape[1], pa.int32()),
                                       pa.array(flat.ravel()))


def isotonic(score: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the non-decreasing function of ``score`` closest to ``label`` (pool adjacent violators)."""
    at, which = np.unique(score, return_inverse=True)
    pools: list[list[float]] = []
    for value, n, first in zip(np.bincount(which, label), np.bincount(which), at):
        pools.append([value, n, first, first])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            value, n, _, last = pools.pop()
            pools[-1] = [pools[-1][0] + value, pools[-1][1] + n, pools[-1][2], last]
    pool = np.array(pools)
    # One prior observation of each kind keeps the ends of the scale off 0 and 1.
    level = (pool[:, 0] + label.mean()) / (pool[:, 1] + 1)
    return pool[:, 2:].ravel(), np.maximum.accumulate(np.repeat(level, 2))


@dataclass
class QualityModel:
    """Standardisation, random features, ridge weights and calibration knots."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        standard = np.clip((stats - self.mean) / self.scale, -5, 5)
        waves = np.cos(standard @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate([waves, np.ones((len(stats), 1))], axis=1)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.knots, self.levels)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def train_quality(stats: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, most: int = 50_000,
                  n_features: int = 256, ridge: float = 1e-3, seed: int = 11) -> QualityModel | None:
    """Fit on labelled documents outside the held-out fold; None if there are none.

    ``stats`` has doc_id and stats. At most about ``most`` labelled documents,
    chosen by a hash of the id, are used: four fifths for the ridge fit, the
    rest for its calibration.
    """
    known = (labels.where(~held_out("doc_id", folds, fold) & F.col("quality").isNotNull())
             .groupBy("doc_id").agg(F.max("quality").cast("double").alias("label")))
    known = hashed_sample(known, F.col("doc_id"), most, known.count())
    part = F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(5)) == 0
    sample = stored(stats.join(known, "doc_id").select("stats", "label", part.alias("calibrate")), "quality")
    width = len((sample.first() or [[]])[0])
    if not width:
        return None
    moments = sample.agg(*[f(F.col("stats")[k]) for f in (F.mean, F.stddev_pop) for k in range(width)]).first()
    random = np.random.default_rng(seed)
    model = QualityModel(np.array(moments[:width]), np.maximum(moments[width:], 1e-6),
                         random.normal(0, 1 / np.sqrt(width), (width, n_features)),
                         random.uniform(0, 2 * np.pi, n_features), np.zeros(n_features + 1), np.zeros(1), np.zeros(1))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features + 1, n_features + 2))
        for batch in batches:
            if len(batch):
                x = model.features(_matrix(batch["stats"]))
                total += x.T @ np.column_stack([x, batch["label"].to_numpy()])
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    parts = sample.where("NOT calibrate").coalesce(16).mapInArrow(equations, "total binary").collect()
    total = sum(np.frombuffer(p.total).reshape(n_features + 1, -1) for p in parts)
    rows = total[-1, -2]
    model.weights = np.linalg.solve(total[:, :-1] + ridge * max(rows, 1) / n_features * np.eye(n_features + 1),
                                    total[:, -1])
    # Tiny samples may leave nothing aside; then the fitted rows calibrate too.
    aside = sample.where("calibrate").toArrow()
    aside = aside if aside.num_rows else sample.toArrow()
    raw = model.features(_matrix(aside["stats"].combine_chunks())) @ model.weights
    model.knots, model.levels = isotonic(raw, aside["label"].to_numpy())
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per document: doc_id, held_out (not used for training), score (0 to 1) and predicted (1 from ``threshold``).

    Only the text enters a score. Null texts count as empty, and empty texts
    are scored by their statistics like any other. Without labels all score 0.5.
    """
    stats = stored(docs.select("doc_id", statistics_column("text").alias("stats")), "text-statistics")
    model = train_quality(stats, labels)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield pa.array(shared.value.score(_matrix(rows)) if len(rows) else np.zeros(0))

    scored = F.lit(0.5) if model is None else score("stats")
    return (stats.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), scored.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
