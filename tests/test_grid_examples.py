"""Small hand-built cases for the grid operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.timeparse import parse_est_period
from quarry.operators import grid as ops
from quarry.plans import grid
from quarry.session import run_dir
from quarry.sources.tables import load_table

AREAS = "area_code string, area_name string, eastern_offset_hours int, interconnect string"
CELLS = "respondent string, type string, ts timestamp_ntz, value double"


def test_period_parsing(spark):
    texts = ["5:00 EST 2/7/2021", "05:00 EST 02/07/2021", "05:00 EDT 04/07/2021", " 05:00 EST 02/07/2021",
             "05:00 EST 02/07/2021\n", "2021-02-07 05:00", "", "NA", "25:00 EST 02/07/2021", None]
    df = spark.createDataFrame([(t,) for t in texts], "period string")
    got = [r.ts for r in df.select(parse_est_period("period").alias("ts")).collect()]
    five = dt.datetime(2021, 2, 7, 5, 0)
    assert got == [five, five] + [None] * 8


def _hour(h):
    return dt.datetime(2021, 2, 7, 0, 0) + dt.timedelta(hours=h)


def test_alignment_shifts_by_offset(spark):
    areas = spark.createDataFrame([("AAAA", "a", 1, "East")], AREAS)
    cells = spark.createDataFrame([("AAAA", "NG", _hour(h), v) for h, v in ((3, 10.0), (4, 20.0), (6, 40.0))],
                                  CELLS)
    plain = {r.ts.hour: r.value for r in ops.hourly_cube(cells, areas).collect()}
    assert plain == {3: 10.0, 4: 20.0, 5: None, 6: 40.0}
    aligned = {r.ts.hour: r.value for r in ops.hourly_cube(cells, areas, align=True).collect()}
    assert aligned == {3: 20.0, 4: None, 5: 40.0, 6: None}


def test_latest_reading_wins(spark):
    t0 = dt.datetime(2021, 1, 1)
    raw = spark.createDataFrame(
        [(1, "05:00 EST 02/07/2021", "AAAA", "NG", 1.0, t0),
         (2, "5:00 EST 2/7/2021", "AAAA", "NG", None, t0 + dt.timedelta(days=1)),
         (3, "05:00 EST 02/07/2021", "AAAA", "NG", 3.0, t0),
         (4, "bad", "AAAA", "NG", 4.0, t0 + dt.timedelta(days=9))],
        "reading_id bigint, period string, respondent string, type string, value double, loaded_at timestamp")
    rows = ops.latest_readings(ops.parse_readings(raw)).collect()
    assert [(r.reading_id, r.value, r.n_versions) for r in rows] == [(2, None, 3)]


def test_second_load_merges_into_current_cells(spark):
    t0 = dt.datetime(2021, 2, 8)
    schema = "reading_id bigint, respondent string, type string, ts timestamp_ntz, value double, loaded_at timestamp"
    first = [(1, "AAAA", "NG", _hour(1), 1.0, t0), (2, "AAAA", "NG", _hour(2), 2.0, t0),
             (3, "AAAA", "NG", _hour(3), 3.0, t0), (4, "AAAA", "NG", _hour(4), 4.0, t0)]
    # A revision, a tie in loading time, a late null, an older row that changes nothing, and a new hour.
    second = [(5, "AAAA", "NG", _hour(1), 10.0, t0 + dt.timedelta(days=1)), (6, "AAAA", "NG", _hour(2), 20.0, t0),
              (7, "AAAA", "NG", _hour(3), None, t0 + dt.timedelta(days=1)),
              (8, "AAAA", "NG", _hour(4), 40.0, t0 - dt.timedelta(days=1)), (9, "AAAA", "NG", _hour(5), 5.0, t0)]
    store = f"{run_dir(spark, 'test-cells')}/cells"
    grid.current_cells(spark, spark.createDataFrame(first, schema), store, "first")
    for _ in range(2):
        cells = grid.current_cells(spark, spark.createDataFrame(second, schema), store, "second")
        got = sorted((r.ts.hour, r.value, r.reading_id, r.n_versions) for r in cells.collect())
        assert got == [(1, 10.0, 5, 2), (2, 20.0, 6, 2), (3, None, 7, 2), (4, 4.0, 4, 2), (5, 5.0, 9, 1)]


def test_chosen_areas_keep_their_rows(spark, small):
    every = [r.area_code for r in load_table(spark, small, "grid_areas").collect()]
    rows = {r.respondent: r for r in grid.grid_area_demand_by_hour(spark, small, every).collect()}
    assert rows
    one = min(rows)
    assert grid.grid_area_demand_by_hour(spark, small, [one, "no such area"]).collect() == [rows[one]]
    for r in grid.grid_demand_hour_profile(spark, small).collect():
        total = sum(row[f"h{r.hour:02d}"] for row in rows.values())
        assert total / len(rows) / len(rows) == pytest.approx(r.mean_demand)


def test_daily_rollup_skips_nulls(spark):
    cube = spark.createDataFrame(
        [("A", dt.datetime(2021, 2, 7, 1), 5.0), ("A", dt.datetime(2021, 2, 7, 2), None),
         ("A", dt.datetime(2021, 2, 8, 1), None)], "respondent string, ts timestamp_ntz, value double")
    got = sorted((str(r.day), r.total, r.n_hours) for r in ops.daily_rollup(cube).collect())
    assert got == [("2021-02-07", 5.0, 1), ("2021-02-08", 0.0, 0)]


def test_hour_profile_divisors(spark):
    rows = [(f"S{s}", dt.datetime(2021, 2, 7) + dt.timedelta(days=d, hours=h), 100.0)
            for s in range(5) for d in range(7) for h in range(24)]
    cube = spark.createDataFrame(rows, "respondent string, ts timestamp_ntz, value double")
    periods = {"day": (10, 18), "night": (20, 3)}
    prof = ops.hour_profile(cube, periods).collect()
    assert len(prof) == 17 and {r.hour for r in prof} == set(range(10, 19)) | {20, 21, 22, 23, 0, 1, 2, 3}
    assert all(r.mean_demand == pytest.approx(140.0) for r in prof)
    assert {(r.hour, r.ordinal) for r in prof if r.period == "night"} >= {(20, 1), (3, 8)}
    assert all(r.mean_demand == pytest.approx(100.0) for r in ops.hour_profile(cube, periods, "days").collect())


def test_hour_range_crosses_midnight():
    assert ops.hour_range(20, 3) == [20, 21, 22, 23, 0, 1, 2, 3]
    assert ops.hour_range(10, 18) == list(range(10, 19))


def test_trend_fit(spark):
    ys = [3, 5, 7, 9, 11, 13, 15, 0, 0]
    prof = spark.createDataFrame([(x, float(y)) for x, y in zip(range(1, 10), ys)], "ordinal int, mean_demand double")
    fit = ops.fit_trend(prof, {"day": F.col("ordinal") <= 7, "flat": F.col("ordinal") == 8}).collect()
    by = {r.fit: r for r in fit}
    assert (by["day"].intercept, by["day"].slope, by["day"].n) == pytest.approx((1.0, 2.0, 7))
    assert by["flat"].slope is None and by["flat"].intercept is None


def test_unpivot_keeps_missing(spark):
    wide = spark.createDataFrame([("05:00 EST 02/07/2021", 1.0, None)], "period string, `A NG` double, `B D` double")
    got = sorted((r.respondent, r.type, r.value) for r in
                 ops.unpivot_wide(wide, "period", {"A NG": ("A", "NG"), "B D": ("B", "D")}).collect())
    assert got == [("A", "NG", 1.0), ("B", "D", None)]
