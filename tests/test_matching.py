"""Match suggestions against a comparison of all pairs; the members are made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.matching import best_matches, block_pairs, distinct_profiles
from quarry.plans.matching import profile_match_suggestions

MEMBERS = "profile_id long, location string, sex string, orientation string, features array<double>"
ALLOWS = {"straight": lambda own, other: own != other, "gay": lambda own, other: own == other,
          "bisexual": lambda own, other: True}


def _all_pairs(members, most):
    def fits(a, b):
        return (a[0] != b[0] and a[1] is not None and a[1] == b[1] and {a[2], b[2]} <= {"f", "m"}
                and {a[3], b[3]} <= set(ALLOWS) and ALLOWS[a[3]](a[2], b[2]) and ALLOWS[b[3]](b[2], a[2]))

    def cosine(a, b):
        size = math.hypot(*a) * math.hypot(*b)
        return round(sum(x * y for x, y in zip(a, b)) / size, 9) if size else 0.0

    found = {}
    for a in members:
        best = sorted((-cosine(a[4], b[4]), b[0]) for b in members if fits(a, b))[:most]
        found |= {(a[0], i + 1): (other, pytest.approx(-score, abs=1e-8)) for i, (score, other) in enumerate(best)}
    return found


@pytest.mark.parametrize("block", [20_000, 30])
def test_matches_equal_a_comparison_of_all_pairs(spark, block):
    rng = random.Random(4)
    members = [(i, rng.choice(["here", "here", "there", None]), rng.choice(["f", "m", "m", "x", None]),
                rng.choice([*ALLOWS, "other", None]), [float(rng.choice([0, 0, 1, 2])) for _ in range(4)]) for i in range(400)]
    members.append((1000, "alone", "f", "bisexual", [1.0] * 4))
    found = best_matches(spark.createDataFrame(members, MEMBERS).repartition(5), 10, block).collect()
    assert {(r.profile_id, r.rank): (r.match_id, r.similarity) for r in found} == _all_pairs(members, 10)
    assert len(found) > 1000


def test_without_members_or_features(spark):
    assert best_matches(spark.createDataFrame([], MEMBERS)).count() == 0
    bare = spark.createDataFrame([(i, "here", "f", "gay", []) for i in (3, 1, 2)], MEMBERS)
    assert sorted(tuple(r) for r in best_matches(bare).collect()) == [
        (1, 1, 2, 0.0), (1, 2, 3, 0.0), (2, 1, 1, 0.0), (2, 2, 3, 0.0), (3, 1, 1, 0.0), (3, 2, 2, 0.0)]


def test_profiles_posted_again_count_once(spark):
    rows = [(4, "here", "f", "gay", None, "a"), (2, "here", "f", "gay", None, "a"), (3, "here", "f", "gay", "a", None),
            (5, "here", "f", "gay", "", "a")]
    found = distinct_profiles(spark.createDataFrame(
        rows, "profile_id long, location string, sex string, orientation string, diet string, essay0 string"))
    assert sorted(r.profile_id for r in found.collect()) == [2, 3, 5]


def test_suggestions(spark, folder):
    rows = profile_match_suggestions(spark, folder).collect()
    assert rows and all(r.match_id != r.profile_id and 1 <= r["rank"] <= 10 and 0 <= r.similarity <= 1 for r in rows)


def test_a_task_holds_few_blocks_of_members(spark):
    rest = ["'f' AS sex", "'gay' AS orientation", "array(1.0D) AS features"]
    members = spark.range(6_000).selectExpr("id AS profile_id", "CAST(id % 300 AS string) AS location", *rest)
    tasks = block_pairs(members, 20).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 6_000
    assert max(r["count"] for r in tasks) <= 200
