"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import run_dir
from quarry.sources.files import write_table


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that a lost executor costs a re-read."""
    return write_table(df, run_dir(df.sparkSession, job))


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's text leaves the remainder ``fold``; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def hashed_sample(df: DataFrame, key: Column, most: int, rows: int) -> DataFrame:
    """About ``most`` of the ``rows`` rows of ``df``, chosen by a hash of ``key``; all of them if they are fewer.

    The same rows are chosen on every run and in every recomputed task.
    """
    if rows <= most:
        return df
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < math.floor(most / rows * (1 << 30)))
