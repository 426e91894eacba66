"""Comparing a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ("grid_areas", "grid_readings", "profiles", "readers", "books", "book_ratings")


def duckdb_rows(folder: str, sql: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalised(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, folder: str, sql: str, digits: int = 6) -> int:
    """Assert a Spark DataFrame and a DuckDB query give the same multiset of rows.

    Columns are matched by name; floats are compared after rounding. Returns
    the number of rows compared.
    """
    cols, rows = duckdb_rows(folder, sql)
    s_cols = spark_df.columns
    assert sorted(cols) == sorted(s_cols), (cols, s_cols)
    idx = [cols.index(c) for c in s_cols]
    d = normalised([tuple(r[i] for i in idx) for r in rows], digits)
    s = normalised([tuple(r) for r in spark_df.collect()], digits)
    if d != s:
        ds, ss = set(d), set(s)
        raise AssertionError(f"{len(d)} oracle rows vs {len(s)} spark rows; "
                             f"only oracle: {sorted(ds - ss, key=str)[:5]}; only spark: {sorted(ss - ds, key=str)[:5]}")
    return len(d)
