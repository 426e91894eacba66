"""Grid jobs that look at readings over time: vintages of daily totals, unusual hours, estimates for gaps
and forecasts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import grid as cubes
from quarry.operators import grid_history as ops
from quarry.plans.grid import (_LATEST, _PARSED, WEEK_END, WEEK_START, _date_range, current_cells, grid_latest_readings,
                               grid_readings_load_validate)
from quarry.session import run_dir
from quarry.sources.files import write_table
from quarry.sources.tables import load_table


def grid_vintage_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each area's daily totals as they were known at the end of every later day in Eastern standard time."""
    out = out_dir or run_dir(spark, "grid_vintage_report")
    readings = grid_readings_load_validate(spark, folder, out_dir=f"{out}/load")
    return write_table(ops.vintages(readings), f"{out}/vintages")


def grid_spike_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose value is far from what the area usually shows at that hour of the week."""
    return ops.spikes(grid_latest_readings(spark, folder))


def grid_gap_estimates(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Both hourly cubes with their missing hours estimated, and estimates of hidden known hours to judge them by."""
    out = out_dir or run_dir(spark, "grid_gap_estimates")
    cells = grid_latest_readings(spark, folder, f"{out}/cells")
    areas = load_table(spark, folder, "grid_areas")
    parts = [cubes.hourly_cube(cells, areas, t).select(F.lit(t).alias("type"), "*") for t in cubes.MEASURES]
    return write_table(ops.fill_gaps(parts[0].unionByName(parts[1])), f"{out}/filled")


def grid_demand_forecast(spark: SparkSession, folder: str, start: str = WEEK_START, end: str = WEEK_END,
                         out_dir: str | None = None) -> DataFrame:
    """Each area's demand for every hour from ``start`` to before ``end``, forecast day by day, and what it came to.

    A day's forecasts use only readings loaded before its midnight in Eastern
    standard time; ``forecast`` is null for an area without a value by then,
    ``actual`` where the hour is missing. Both times are midnights.
    """
    out = out_dir or run_dir(spark, "grid_demand_forecast")
    readings = grid_readings_load_validate(spark, folder, out_dir=f"{out}/load").where("type = 'D'")
    first, last = datetime.fromisoformat(start).date(), datetime.fromisoformat(end).date() - timedelta(days=1)
    forecasts = ops.forecast_days(readings, _date_range(first, last))
    hour = F.make_dt_interval(hours=F.lit(1))
    span = [F.lit(t).cast("timestamp_ntz") for t in (start, end)]
    hours = readings.select("respondent").distinct().select(
        "respondent", F.explode(F.sequence(span[0], span[1] - hour, hour)).alias("ts"))
    actual = current_cells(spark, readings, f"{out}/current_cells").select("respondent", "ts", F.col("value").alias("actual"))
    keys = ["respondent", "ts"]
    return write_table(hours.join(forecasts, keys, "left").join(actual, keys, "left").select(*keys, "forecast", "actual"),
                       f"{out}/forecasts")


# ================================================================ reference SQL

GRID_VINTAGE_REPORT_SQL = "WITH " + _PARSED + """,
valid AS (
  SELECT *, CAST(ts AS DATE) AS day, timezone('UTC', loaded_at) AS loaded FROM parsed
  WHERE ts IS NOT NULL AND type IN ('NG', 'D') AND respondent IN (SELECT area_code FROM grid_areas)),
dates AS (
  SELECT type, respondent, day, CAST(unnest(generate_series(CAST(day AS TIMESTAMP), CAST(CAST(
    (SELECT max(loaded) FROM valid) - INTERVAL 5 HOUR AS DATE) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS as_of
  FROM (SELECT DISTINCT type, respondent, day FROM valid)),
known AS (
  SELECT d.type, d.respondent, d.day, d.as_of, v.value,
         row_number() OVER (PARTITION BY d.type, d.respondent, d.as_of, v.ts ORDER BY v.loaded_at DESC, v.reading_id DESC) AS place
  FROM dates AS d LEFT JOIN valid AS v ON d.type = v.type AND d.respondent = v.respondent AND d.day = v.day
   AND v.loaded <= CAST(d.as_of AS TIMESTAMP) + INTERVAL 29 HOUR)
SELECT type, respondent, day, as_of, coalesce(sum(value) FILTER (WHERE place = 1), 0) AS total,
       count(value) FILTER (WHERE place = 1) AS n_hours
FROM known GROUP BY type, respondent, day, as_of"""

GRID_SPIKE_REPORT_SQL = "WITH " + _LATEST + """,
judged AS (
  SELECT c.respondent, c.type, c.ts, c.value, median(n.value) AS usual, list(n.value) AS near
  FROM latest AS c JOIN latest AS n ON c.respondent = n.respondent AND c.type = n.type AND c.value IS NOT NULL
   AND n.value IS NOT NULL AND c.ts != n.ts AND n.ts IN (
     c.ts - INTERVAL 28 DAY, c.ts - INTERVAL 21 DAY, c.ts - INTERVAL 14 DAY, c.ts - INTERVAL 7 DAY,
     c.ts + INTERVAL 7 DAY, c.ts + INTERVAL 14 DAY, c.ts + INTERVAL 21 DAY, c.ts + INTERVAL 28 DAY)
  GROUP BY c.respondent, c.type, c.ts, c.value HAVING count(*) >= 4),
spread AS (
  SELECT *, list_aggregate(list_transform(near, lambda v: abs(v - usual)), 'median') AS deviation FROM judged)
SELECT respondent, type, ts, value, usual, deviation FROM spread
WHERE abs(value - usual) > 5 * deviation AND abs(value - usual) > 0.5 * abs(usual)"""
