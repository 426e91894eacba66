"""Reproducible keyed hashing for folds and splits.

``h(s)`` is the first 8 hex digits of the MD5 digest of the UTF-8 text ``s``,
read as an unsigned 32-bit integer. It depends only on the key text, so folds
and splits are identical on every run and under any partitioning, unlike
``rand()``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(*parts: Column | str) -> Column:
    """h(':'.join(parts)) as a bigint in [0, 2**32)."""
    text = F.concat_ws(":", *[F.col(p) if isinstance(p, str) else p for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def key_bucket(k: int, *parts: Column | str) -> Column:
    """h(':'.join(parts)) mod k."""
    return (key_hash(*parts) % F.lit(k)).cast("int")
