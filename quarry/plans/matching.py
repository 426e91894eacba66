"""The matching job: members of the same place who could date, by the likeness of their essays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.matching import best_matches, distinct_profiles
from quarry.plans.essays import EssayJob
from quarry.session import run_dir
from quarry.sources.files import write_table


def profile_match_suggestions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """For each member, the ten members of the same place they could date whose essays are most like theirs.

    A profile posted again takes part once; the vocabulary and its weights come from all profiles.
    """
    job = EssayJob(spark, folder, out_dir or run_dir(spark, "profile_match_suggestions"))
    members = distinct_profiles(job.profiles).join(job.features.select("profile_id", "features"), "profile_id")
    return write_table(best_matches(write_table(members, f"{job.out}/members")), f"{job.out}/suggestions")
