"""Grid jobs: hourly electricity readings to cubes, daily and hourly profiles.

The generation job parses and validates raw readings, merges revisions into
current cells, builds the net-generation cube, aligns every area to Eastern
time *before* cutting out the week, and averages the daily totals across
areas. The demand job builds the demand cube for the week, keeps chosen day
and night hours and averages per hour of day; the trend job fits a line to
each half of that profile.

Each ``*_SQL`` constant states the same result in plain SQL over the raw
tables, for checking the Spark job against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.timeparse import parse_est_period
from quarry.operators import grid as ops
from quarry.session import run_dir
from quarry.sources.batches import add_batch, read_batches
from quarry.sources.files import write_table
from quarry.sources.tables import load_table

WEEK_START, WEEK_END = "2021-02-07 00:00:00", "2021-02-14 00:00:00"
# Hours of day kept by the demand profile: 10:00-18:00 and 20:00-03:00.
DEMAND_PERIODS = {"day": (10, 18), "night": (20, 3)}


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load_table(spark, folder, name)


def grid_readings_load_validate(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parsed readings of known areas and measure types; rejected rows are
    written to a quarantine with a reason, valid rows to the readings table."""
    out = out_dir or run_dir(spark, "grid_readings_load_validate")
    parsed = ops.parse_readings(_raw(spark, folder, "grid_readings"))
    valid, bad = ops.validate_readings(parsed, _raw(spark, folder, "grid_areas"))
    write_table(bad, f"{out}/quarantine")
    return write_table(valid, f"{out}/readings")


def current_cells(spark: SparkSession, readings: DataFrame, store: str, load: str = "readings") -> DataFrame:
    """Upsert one load of parsed readings into the current-cells table at ``store`` and return the table.

    Only the load's own cells are written; the first load creates the table. A
    load that was merged before changes nothing.
    """
    add_batch(ops.latest_readings(readings), store, load)
    return ops.merge_cells(read_batches(spark, store))


def grid_latest_readings(spark: SparkSession, folder: str, out_dir: str | None = None,
                         load: str = "readings") -> DataFrame:
    """One current reading per (respondent, type, hour) of all parsed rows, with version counts.

    With the ``out_dir`` of an earlier run and a new name for the ``load``, the
    readings are merged into that run's table.
    """
    out = out_dir or run_dir(spark, "grid_latest_readings")
    parsed = ops.parse_readings(_raw(spark, folder, "grid_readings"))
    return current_cells(spark, parsed, f"{out}/current_cells", load)


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return ops.latest_readings(ops.parse_readings(_raw(spark, folder, "grid_readings")))


def grid_hourly_cube(spark: SparkSession, folder: str, measure_type: str = "NG") -> DataFrame:
    """Dense area-by-hour cube of one measure over the full span; missing cells are null."""
    return ops.hourly_cube(_cells(spark, folder), _raw(spark, folder, "grid_areas"), measure_type)


def grid_local_time_alignment(spark: SparkSession, folder: str, measure_type: str = "NG") -> DataFrame:
    """The cube with each area shifted by its clock offset onto Eastern time."""
    return ops.hourly_cube(_cells(spark, folder), _raw(spark, folder, "grid_areas"), measure_type,
                           align=True)


def grid_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals and non-null hour counts per measure, area and day (unshifted)."""
    cells, areas = _cells(spark, folder), _raw(spark, folder, "grid_areas")
    parts = [ops.daily_rollup(ops.hourly_cube(cells, areas, t)).select(F.lit(t).alias("type"), "*")
             for t in ops.MEASURES]
    return parts[0].unionByName(parts[1]).select(
        "type", "respondent", "day", "total", F.col("n_hours").cast("bigint"))


def grid_daily_generation_report(spark: SparkSession, folder: str, start: str = WEEK_START,
                                 end: str = WEEK_END, out_dir: str | None = None) -> DataFrame:
    """Mean daily net generation across areas for one week on Eastern time."""
    out = out_dir or run_dir(spark, "grid_daily_generation_report")
    readings = grid_readings_load_validate(spark, folder, out_dir=f"{out}/load")
    cells = current_cells(spark, readings, f"{out}/current_cells")
    cube = ops.hourly_cube(cells, _raw(spark, folder, "grid_areas"), "NG", start, end, align=True)
    return write_table(ops.daily_mean(ops.daily_rollup(cube)), f"{out}/daily_mean")


def demand_profile(cells: DataFrame, areas: DataFrame, start: str = WEEK_START, end: str = WEEK_END,
                   divisor: str = "series") -> DataFrame:
    cube = ops.hourly_cube(cells, areas, "D", start, end)
    return ops.hour_profile(cube, DEMAND_PERIODS, divisor)


def grid_demand_hour_profile(spark: SparkSession, folder: str, start: str = WEEK_START,
                             end: str = WEEK_END, divisor: str = "series",
                             out_dir: str | None = None) -> DataFrame:
    """Mean demand by hour of day for one week over the chosen day and night hours."""
    out = out_dir or run_dir(spark, "grid_demand_hour_profile")
    readings = grid_readings_load_validate(spark, folder, out_dir=f"{out}/load")
    cells = current_cells(spark, readings, f"{out}/current_cells")
    profile = demand_profile(cells, _raw(spark, folder, "grid_areas"), start, end, divisor)
    return write_table(profile, f"{out}/profile")


def grid_demand_trend_fit(spark: SparkSession, folder: str, start: str = WEEK_START,
                          end: str = WEEK_END) -> DataFrame:
    """Least-squares lines of mean demand on hour ordinal: day (10:00-16:00) and night."""
    profile = demand_profile(_cells(spark, folder), _raw(spark, folder, "grid_areas"), start, end)
    fits = {"day": (F.col("period") == "day") & F.col("ordinal").between(1, 7),
            "night": F.col("period") == "night"}
    return ops.fit_trend(profile, fits)


def grid_area_demand_by_hour(spark: SparkSession, folder: str, areas: list[str] | None = None,
                             start: str = WEEK_START, end: str = WEEK_END) -> DataFrame:
    """Demand of chosen areas over one week: a row per area, a column per hour of the demand profile.

    ``areas`` are area codes; by default the areas on Eastern time are taken,
    which can be compared hour by hour.
    """
    known = _raw(spark, folder, "grid_areas")
    chosen = F.col("eastern_offset_hours") == 0 if areas is None else F.col("area_code").isin(areas)
    cube = ops.hourly_cube(_cells(spark, folder), known, "D", start, end)
    cube = cube.join(known.where(chosen).select(F.col("area_code").alias("respondent")), "respondent", "left_semi")
    return ops.hour_totals(cube, sorted(h for a, b in DEMAND_PERIODS.values() for h in ops.hour_range(a, b)))


def grid_energy_balance_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Net generation against demand, with subtotals over places and times; writes the report."""
    out = out_dir or run_dir(spark, "grid_energy_balance_report")
    balance = ops.energy_balance(_cells(spark, folder), _raw(spark, folder, "grid_areas"))
    return write_table(balance, f"{out}/report")


def grid_restatement_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """How late and revised readings changed each area's daily net generation since its publication."""
    out = out_dir or run_dir(spark, "grid_restatement_report")
    readings = grid_readings_load_validate(spark, folder, out_dir=f"{out}/load")
    return write_table(ops.restatements(readings.where(F.col("type") == "NG")), f"{out}/report")


def grid_series_matrix(spark: SparkSession, folder: str, start: str | None = None,
                       end: str | None = None) -> DataFrame:
    """Daily totals laid out as one row per measure and area with one column per day."""
    daily = grid_daily_rollup(spark, folder)
    if start is not None:
        daily = daily.where(F.col("day") >= F.to_date(F.lit(start)))
    if end is not None:
        daily = daily.where(F.col("day") < F.to_date(F.lit(end)))
    lo, hi = daily.agg(F.min("day"), F.max("day")).first()
    days = [] if lo is None else [str(d) for d in _date_range(lo, hi)]
    return ops.series_matrix(daily, days)


def _date_range(lo, hi):
    import datetime as dt
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def load_wide_export(spark: SparkSession, path: str, period_col: str = "period",
                     series: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Read a headed, tab-separated wide export and unpivot it to long readings.

    Every column but ``period_col`` holds one series; by default its header is
    ``"<area> <type>"``, or ``series`` maps each header to ``(area, type)``.
    Returns ``(respondent, type, ts, value)`` with ``ts`` parsed from the hour
    text; missing values stay null and unparsable hours get a null ``ts``.
    """
    wide = spark.read.option("header", True).option("sep", "\t").csv(path)
    if series is None:
        series = {c: tuple(c.split(" ", 1)) for c in wide.columns if c != period_col}
    long = ops.unpivot_wide(wide, period_col, series)
    return long.select("respondent", "type", parse_est_period("period").alias("ts"), "value")


def grid_readings_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per respondent and type: rows, unparsed hours, nulls, revisions, late rows, missing hours."""
    parsed = ops.parse_readings(_raw(spark, folder, "grid_readings"))
    return ops.readings_quality(parsed, ops.latest_readings(parsed))


# ================================================================ reference SQL

_P = r"'(\d{1,2}):(\d{2}) EST (\d{1,2})/(\d{1,2})/(\d{4})'"


def _g(i: int) -> str:
    return f"CAST(regexp_extract(period, {_P}, {i}) AS BIGINT)"


_PARSED = f"""parsed AS (
  SELECT *, CASE WHEN regexp_full_match(period, {_P})
                 THEN make_timestamp({_g(5)}, {_g(3)}, {_g(4)}, {_g(1)}, {_g(2)}, 0) END AS ts
  FROM grid_readings)"""

_LATEST = _PARSED + """,
latest AS (
  SELECT respondent, type, ts, value, loaded_at, reading_id, n_versions FROM (
    SELECT *, row_number() OVER c AS rn, count(*) OVER c AS n_versions FROM parsed WHERE ts IS NOT NULL
    WINDOW c AS (PARTITION BY respondent, type, ts ORDER BY loaded_at DESC, reading_id DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
  WHERE rn = 1)"""


def _cube(t: str, name: str, align: bool = False, start: str | None = None, end: str | None = None) -> str:
    lo = "(SELECT min(ts) FROM typed_{n})".format(n=name)
    hi = "(SELECT max(ts) FROM typed_{n})".format(n=name)
    if start:
        lo = f"greatest({lo}, TIMESTAMP '{start}')"
    if end:
        hi = f"least({hi}, TIMESTAMP '{end}' - INTERVAL 1 HOUR)"
    shift = "l.ts - a.eastern_offset_hours * INTERVAL 1 HOUR" if align else "l.ts"
    return f"""typed_{name} AS (
  SELECT l.respondent, l.ts, {shift} AS vts, l.value FROM latest AS l
  JOIN grid_areas AS a ON l.respondent = a.area_code WHERE l.type = '{t}'),
axis_{name} AS (
  SELECT s.respondent, unnest(generate_series({lo}, {hi}, INTERVAL 1 HOUR)) AS ts
  FROM (SELECT DISTINCT respondent FROM typed_{name}) AS s),
{name} AS (
  SELECT x.respondent, x.ts, v.value FROM axis_{name} AS x
  LEFT JOIN typed_{name} AS v ON x.respondent = v.respondent AND x.ts = v.vts)"""


GRID_READINGS_LOAD_VALIDATE_SQL = "WITH " + _PARSED + """
SELECT reading_id, respondent, type, ts, value, loaded_at FROM parsed
WHERE ts IS NOT NULL AND type IN ('NG', 'D') AND respondent IN (SELECT area_code FROM grid_areas)"""

GRID_LATEST_READINGS_SQL = "WITH " + _LATEST + "\nSELECT * FROM latest"

GRID_HOURLY_CUBE_SQL = "WITH " + _LATEST + ",\n" + _cube("NG", "cube") + "\nSELECT * FROM cube"

GRID_LOCAL_TIME_ALIGNMENT_SQL = ("WITH " + _LATEST + ",\n" + _cube("NG", "cube", align=True)
                                 + "\nSELECT * FROM cube")

GRID_DAILY_ROLLUP_SQL = ("WITH " + _LATEST + ",\n" + _cube("NG", "ng") + ",\n" + _cube("D", "d") + """
SELECT 'NG' AS type, respondent, CAST(ts AS DATE) AS day, coalesce(sum(value), 0) AS total,
       count(value) AS n_hours FROM ng GROUP BY respondent, CAST(ts AS DATE)
UNION ALL
SELECT 'D', respondent, CAST(ts AS DATE), coalesce(sum(value), 0), count(value)
FROM d GROUP BY respondent, CAST(ts AS DATE)""")

GRID_DAILY_GENERATION_REPORT_SQL = ("WITH " + _LATEST + ",\n"
                                    + _cube("NG", "cube", True, WEEK_START, WEEK_END) + """
SELECT day, avg(total) AS mean_net_generation FROM (
  SELECT respondent, CAST(ts AS DATE) AS day, coalesce(sum(value), 0) AS total
  FROM cube GROUP BY respondent, CAST(ts AS DATE))
GROUP BY day""")

_PROFILE = ("WITH " + _LATEST + ",\n" + _cube("D", "cube", False, WEEK_START, WEEK_END) + """,
hours AS (
  SELECT h AS hour, 'day' AS period, h - 9 AS ordinal FROM range(10, 19) AS t(h)
  UNION ALL SELECT h, 'night', CASE WHEN h >= 20 THEN h - 19 ELSE h + 5 END
  FROM (SELECT unnest([20, 21, 22, 23, 0, 1, 2, 3]) AS h)),
per AS (
  SELECT c.respondent, hours.hour, hours.period, hours.ordinal, coalesce(sum(c.value), 0) AS total
  FROM cube AS c JOIN hours ON hour(c.ts) = hours.hour
  GROUP BY c.respondent, hours.hour, hours.period, hours.ordinal),
profile AS (
  SELECT CAST(hour AS INTEGER) AS hour, period, CAST(ordinal AS INTEGER) AS ordinal,
         avg(total / (SELECT count(DISTINCT respondent) FROM cube)) AS mean_demand
  FROM per GROUP BY hour, period, ordinal)""")

GRID_DEMAND_HOUR_PROFILE_SQL = _PROFILE + "\nSELECT * FROM profile"

GRID_DEMAND_TREND_FIT_SQL = _PROFILE + """
SELECT 'day' AS fit, regr_intercept(mean_demand, ordinal) AS intercept, regr_slope(mean_demand, ordinal) AS slope,
       count(*) AS n FROM profile WHERE period = 'day' AND ordinal BETWEEN 1 AND 7
UNION ALL
SELECT 'night', regr_intercept(mean_demand, ordinal), regr_slope(mean_demand, ordinal), count(*)
FROM profile WHERE period = 'night'"""

GRID_AREA_DEMAND_BY_HOUR_SQL = ("WITH " + _LATEST + ",\n" + _cube("D", "cube", False, WEEK_START, WEEK_END)
                                + "\nSELECT respondent, " + ", ".join(
    f"coalesce(sum(value) FILTER (WHERE hour(ts) = {h}), 0) AS h{h:02d}"
    for h in [0, 1, 2, 3, 10, 11, 12, 13, 14, 15, 16, 17, 18, 20, 21, 22, 23]) + """
FROM cube WHERE respondent IN (SELECT area_code FROM grid_areas WHERE eastern_offset_hours = 0) GROUP BY respondent""")

GRID_ENERGY_BALANCE_REPORT_SQL = "WITH " + _LATEST + """,
pairs AS (
  SELECT a.area_code, a.interconnect, strftime(g.ts, '%Y-%m-%d') AS day, strftime(g.ts, '%Y-%m') AS month,
         g.value AS ng, d.value AS d
  FROM latest AS g JOIN latest AS d ON g.respondent = d.respondent AND g.ts = d.ts AND g.type = 'NG' AND d.type = 'D'
  JOIN grid_areas AS a ON g.respondent = a.area_code WHERE g.value IS NOT NULL AND d.value IS NOT NULL),
places AS (
  SELECT 'area' AS place_level, area_code AS place, * FROM pairs
  UNION ALL SELECT 'interconnect', interconnect, * FROM pairs UNION ALL SELECT 'all', 'all', * FROM pairs),
times AS (
  SELECT 'day' AS time_level, day AS period, * FROM places
  UNION ALL SELECT 'month', month, * FROM places UNION ALL SELECT 'all', 'all', * FROM places)
SELECT place_level, place, time_level, period, sum(ng) AS generation, sum(d) AS demand,
       round(sum(ng) - sum(d), 3) AS balance, count(*) AS n_hours
FROM times GROUP BY place_level, place, time_level, period"""

GRID_RESTATEMENT_REPORT_SQL = "WITH " + _PARSED + """,
ng AS (
  SELECT *, loaded_at <= timezone('UTC', date_trunc('day', ts) + INTERVAL 53 HOUR) AS early FROM parsed
  WHERE ts IS NOT NULL AND type = 'NG' AND respondent IN (SELECT area_code FROM grid_areas)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY respondent, ts ORDER BY loaded_at DESC, reading_id DESC) AS final_place,
         row_number() OVER (PARTITION BY respondent, ts, early ORDER BY loaded_at DESC, reading_id DESC) AS early_place
  FROM ng),
hours AS (
  SELECT respondent, ts, max(value) FILTER (WHERE final_place = 1) AS final_value,
         max(value) FILTER (WHERE early AND early_place = 1) AS first_value
  FROM ranked GROUP BY respondent, ts)
SELECT respondent, CAST(ts AS DATE) AS day, coalesce(sum(first_value), 0) AS first_total,
       coalesce(sum(final_value), 0) AS final_total,
       round(coalesce(sum(final_value), 0) - coalesce(sum(first_value), 0), 3) AS change,
       count(*) FILTER (WHERE first_value IS DISTINCT FROM final_value) AS n_changed
FROM hours GROUP BY respondent, CAST(ts AS DATE)"""

GRID_READINGS_QUALITY_SQL = "WITH " + _LATEST + """,
r AS (
  SELECT respondent, type, count(*) AS n_rows, count(*) FILTER (WHERE ts IS NULL) AS n_unparsed,
         count(*) FILTER (WHERE value IS NULL) AS n_null_value,
         count(*) FILTER (WHERE ts IS NOT NULL
                          AND loaded_at > timezone('UTC', ts + INTERVAL 5 HOUR) + INTERVAL 24 HOUR) AS n_late
  FROM parsed GROUP BY respondent, type),
c AS (
  SELECT respondent, type, count(*) FILTER (WHERE n_versions > 1) AS n_revised,
         CAST(date_diff('hour', min(ts), max(ts)) + 1 - count(*) AS BIGINT) AS n_missing_hours
  FROM latest GROUP BY respondent, type)
SELECT r.respondent, r.type, r.n_rows, r.n_unparsed, r.n_null_value, coalesce(c.n_revised, 0) AS n_revised,
       r.n_late, coalesce(c.n_missing_hours, 0) AS n_missing_hours
FROM r LEFT JOIN c ON r.respondent = c.respondent AND r.type = c.type"""
