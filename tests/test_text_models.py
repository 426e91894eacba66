"""Scoring from a saved model, and fold vocabularies without the fold's own documents."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import text as ops
from quarry.operators.learn import with_vector
from quarry.plans.essays import EssayJob


def test_fold_vocabularies_equal_those_of_the_other_documents(spark):
    counts = [(1, "a", 3), (1, "b", 1), (2, "a", 1), (3, "c", 9), (4, "b", 2), (4, "c", 1), (5, "b", 1), (6, "a", 1)]
    counts = spark.createDataFrame(counts, "profile_id long, term string, n long")
    # Document 7 has no terms; fold 2 of the second repeat holds it alone.
    folds = [(i, 1, i % 3) for i in range(1, 8)] + [(i, 2, i % 2) for i in range(1, 7)] + [(7, 2, 2)]
    folds = spark.createDataFrame(folds, "profile_id long, repeat int, fold int")
    found = ops.fold_vocabularies(counts, folds, 0.3, 0.5).collect()
    assert len(found) == 6
    for r in found:
        rest = folds.where((F.col("repeat") == r.repeat) & (F.col("fold") != r.fold))
        own = ops.vocabulary(counts.join(rest, "profile_id", "left_semi"), rest.count(), 0.3, 0.5).orderBy("index").collect()
        assert (r.terms, r.idf) == ([v.term for v in own], [v.idf for v in own])
        assert r.n_docs == folds.where((F.col("repeat") == r.repeat) & (F.col("fold") == r.fold)).count()
