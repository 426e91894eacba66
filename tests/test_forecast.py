"""Demand forecasts: what they may know, what they fall back on, and how good they are."""

import statistics
from datetime import date, datetime, timedelta, timezone

from quarry.operators.grid_history import forecast_days
from quarry.plans import grid, grid_history

DAY = date(2021, 2, 7)
MIDNIGHT = datetime(2021, 2, 7, 5, tzinfo=timezone.utc)
READINGS = "reading_id long, respondent string, ts timestamp_ntz, value double, loaded_at timestamp"


def _forecasts(spark, rows, days=(DAY,)):
    readings = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], READINGS)
    return {(r.respondent, r.ts): r.forecast for r in forecast_days(readings, list(days)).collect()}


def test_only_readings_loaded_before_the_day_count(spark):
    hour = datetime(2021, 1, 31, 9)
    early, late = MIDNIGHT - timedelta(seconds=1), MIDNIGHT
    rows = [("A", hour, 10.0, early - timedelta(days=5)), ("A", hour, 30.0, early), ("A", hour, None, early),
            ("A", hour - timedelta(days=7), 50.0, early), ("A", hour + timedelta(days=1), 7.0, early),
            ("B", datetime(2020, 12, 1), 4.0, early), ("C", hour, None, early)]
    found = _forecasts(spark, rows)
    assert len(found) == 48 and {area for area, _ in found} == {"A", "B"}
    # The corrected value of last week and that of the week before; elsewhere the mean of all readings.
    assert found["A", datetime(2021, 2, 7, 9)] == 40.0
    assert found["A", datetime(2021, 2, 7, 10)] == (10 + 30 + 50 + 7) / 4
    assert found["B", datetime(2021, 2, 7, 23)] == 4.0
    assert _forecasts(spark, rows + [("A", hour, 999.0, late), ("C", hour, 5.0, late)]) == found
    # A day later, the same hour of day is known, the same hour of the week only from the day in between.
    later = _forecasts(spark, rows, [DAY + timedelta(days=1)])
    assert later["A", datetime(2021, 2, 8, 9)] == 7.0


def test_forecasts_beat_the_value_of_a_week_before(spark, data_root):
    folder = f"{data_root}/sf0.01"
    cube = {(r.respondent, r.ts): r.value for r in grid.grid_hourly_cube(spark, folder, "D").collect()}
    rows = grid_history.grid_demand_forecast(spark, folder).collect()
    assert len(rows) == 168 * len({area for area, _ in cube})
    ours, repeated = [], []
    for r in rows:
        assert r.actual == cube[r.respondent, r.ts]
        before = cube[r.respondent, r.ts - timedelta(days=7)]
        if None not in (r.forecast, r.actual, before):
            ours.append(abs(r.forecast - r.actual))
            repeated.append(abs(before - r.actual))
    assert len(ours) >= 300 and statistics.median(ours) < 0.9 * statistics.median(repeated)
