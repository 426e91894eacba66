"""Writers and readers round-trip their tables exactly."""

import tempfile

import pytest

from quarry.sources.files import read_delimited, read_table_if_exists, write_csv, write_table
from quarry.plans import grid


def test_parquet_round_trip(spark):
    out = tempfile.mkdtemp(prefix="quarry-test-")
    df = spark.createDataFrame([(1, "a", None), (2, None, 1.5), (2, None, 1.5)], "k bigint, s string, v double")
    back = write_table(df, f"{out}/t")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    with pytest.raises(Exception):
        write_table(df, f"{out}/t")
    assert read_table_if_exists(spark, f"{out}/missing") is None


def test_csv_round_trip_keeps_quoted_text(spark):
    out = tempfile.mkdtemp(prefix="quarry-test-")
    df = spark.createDataFrame([(1, 'say "hi", then\nleave'), (2, "")], "k int, text string")
    write_csv(df, f"{out}/csv")
    back = read_delimited(spark, f"{out}/csv", "k int, text string", multiline=True)
    got = {r.k: r.text for r in back.collect()}
    assert got[1] == 'say "hi", then\nleave'
    assert got[2] in ("", None)


def test_wide_export_loader(spark):
    out = tempfile.mkdtemp(prefix="quarry-test-")
    wide = spark.createDataFrame([("05:00 EST 02/07/2021", "1.5", None), ("bad", "2", "3")],
                                 "period string, `AAAA NG` string, `BBBB D` string")
    write_csv(wide, f"{out}/w", sep="\t")
    rows = sorted((r.respondent, r.type, str(r.ts), r.value) for r in grid.load_wide_export(spark, f"{out}/w").collect())
    assert rows == [("AAAA", "NG", "2021-02-07 05:00:00", 1.5), ("AAAA", "NG", "None", 2.0),
                    ("BBBB", "D", "2021-02-07 05:00:00", None), ("BBBB", "D", "None", 3.0)]


def test_spread_only_adds_partitions_where_there_are_too_few(spark):
    from quarry.sources.tables import spread
    few = spark.range(100).coalesce(1)
    spread_out = spread(few, 4)
    assert spread_out.rdd.getNumPartitions() == 4
    assert sorted(r.id for r in spread_out.collect()) == list(range(100))
    many = spark.range(100, numPartitions=6)
    assert spread(many, 4) is many
