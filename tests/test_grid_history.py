"""Vintages, spikes and gap estimates of grid readings, against plain SQL and small series made up for the tests."""

import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from quarry.operators import grid_history as ops
from quarry.plans import grid, grid_history

START = datetime(2021, 1, 4)


@pytest.mark.parametrize("name", ["grid_vintage_report", "grid_spike_report"])
def test_matches_sql(spark, folder, name):
    assert_same(getattr(grid_history, name)(spark, folder), folder, getattr(grid_history, name.upper() + "_SQL"))


def test_vintages_agree_with_first_and_final_totals(spark, small):
    rows = grid_history.grid_vintage_report(spark, small).where("type = 'NG'").collect()
    found = {(r.respondent, r.day, r.as_of): r.total for r in rows}
    last = max(as_of for _, _, as_of in found)
    for r in grid.grid_restatement_report(spark, small).collect():
        assert found[r.respondent, r.day, last] == pytest.approx(r.final_total)
        first = r.day + timedelta(days=1)
        if first <= last:
            assert found[r.respondent, r.day, first] == pytest.approx(r.first_total)


def _cells(spark, series):
    rows = [(name, "D", START + timedelta(hours=h), float(v)) for name, values in series.items() for h, v in enumerate(values)
            if v is not None]
    return spark.createDataFrame(rows, "respondent string, type string, ts timestamp_ntz, value double")


def test_spikes(spark):
    hours = 24 * 7 * 7
    steady = [100 + h % 24 + 30 * (h // 168) for h in range(hours)]
    planted = list(steady)
    planted[500], planted[900], planted[901] = 9000, 1, None
    rows = ops.spikes(_cells(spark, {"STEADY": steady, "PLANTED": planted})).collect()
    assert {(r.respondent, r.ts) for r in rows} == {("PLANTED", START + timedelta(hours=h)) for h in (500, 900)}
    doubled = ops.spikes(_cells(spark, {"X": [v and 2 * v for v in planted]})).collect()
    assert sorted((r.value / 2, r.usual / 2, r.deviation / 2) for r in doubled) == sorted((r.value, r.usual, r.deviation) for r in rows)


def test_gap_estimates(spark, data_root):
    filled = grid_history.grid_gap_estimates(spark, f"{data_root}/sf0.01").collect()
    cube = {t: {(r.respondent, r.ts): r.value for r in grid.grid_hourly_cube(spark, f"{data_root}/sf0.01", t).collect()}
            for t in ("NG", "D")}
    assert len(filled) == sum(map(len, cube.values()))
    first = {t: min(ts for _, ts in cells) for t, cells in cube.items()}
    ours, repeated, last = [], [], {}
    for r in sorted(filled, key=lambda r: (r.type, r.respondent, r.ts)):
        known = cube[r.type][r.respondent, r.ts]
        assert r.source == ("estimated" if known is None else "known") and r.value is not None
        assert known is None or r.value == known
        test = known is not None and (r.ts - first[r.type]) // timedelta(hours=1) % 53 < 3
        assert (r.test_estimate is not None) == test
        if test and (r.type, r.respondent) in last:
            ours.append(abs(r.test_estimate - known))
            repeated.append(abs(last[r.type, r.respondent] - known))
        elif known is not None and not test:
            last[r.type, r.respondent] = known
    assert len(ours) >= 300 and statistics.median(ours) <= 0.8 * statistics.median(repeated)


def test_hidden_hours_do_not_shape_their_estimates(spark):
    values = [None if h in (60, 61, 300) else 50 + h % 24 for h in range(400)]
    changed = [v if v is None or h % 53 > 2 else 7777 for h, v in enumerate(values)]
    both = [{r.ts: r for r in ops.fill_gaps(_cells_cube(spark, v)).collect()} for v in (values, changed)]
    assert {ts: r.test_estimate for ts, r in both[0].items()} == {ts: r.test_estimate for ts, r in both[1].items()}
    assert both[0][START + timedelta(hours=300)].value == 50 + 300 % 24
    single = ops.fill_gaps(_cells_cube(spark, [None, None, None, None, 5.0])).collect()
    assert [r.value for r in single] == [5.0] * 5
    assert [r.value for r in ops.fill_gaps(_cells_cube(spark, [None, None])).collect()] == [None, None]


def _cells_cube(spark, values):
    rows = [("D", "X", START + timedelta(hours=h), None if v is None else float(v)) for h, v in enumerate(values)]
    return spark.createDataFrame(rows, "type string, respondent string, ts timestamp_ntz, value double")


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_dates_without_a_load_are_filled_in_after_the_last_shuffle(spark, small, capsys):
    plan = _plan(ops.vintages(grid.grid_readings_load_validate(spark, small)), capsys)
    assert plan.count("Generate explode") == 1
    assert plan.index("Generate explode") < plan.index("Exchange")


def test_no_hour_reads_its_whole_series_again(spark, capsys):
    cells = _cells(spark, {"A": [1, None, 3]}).select("type", "respondent", "ts", "value")
    filled = ops.fill_gaps(cells)
    assert "unboundedfollowing" not in _plan(filled, capsys).lower()
    gap = [(1, 1.0), (None, 2.0), (3, 3.0)]
    cube = spark.createDataFrame([("D", "A", START + timedelta(hours=h), v and float(v)) for h, (v, _) in enumerate(gap)],
                                 "type string, respondent string, ts timestamp_ntz, value double")
    assert [r.value for r in ops.fill_gaps(cube).orderBy("ts").collect()] == [want for _, want in gap]
