"""Hourly grid readings: parsing, current cells, dense cubes and roll-ups.

Raw readings are ``(reading_id, period, respondent, type, value, loaded_at)``
with the hour as text. A *cell* is ``(respondent, type, ts)``; revisions and
repeats of a cell are merged by keeping the row with the latest ``loaded_at``
(ties to the largest ``reading_id``). A *cube* is one row per series and hour
over a gap-free hourly axis, with missing cells as explicit nulls, built by
generating each series' hours with ``sequence`` and left-joining the cells on
``(respondent, ts)`` - an equi-join, never a cross product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.timeparse import parse_est_period

MEASURES = ("NG", "D")


def _one_hour() -> Column:
    return F.make_dt_interval(hours=F.lit(1))


def parse_readings(raw: DataFrame) -> DataFrame:
    """Raw readings with ``ts``: the EST wall-clock hour, null when the text does not parse."""
    return raw.withColumn("ts", parse_est_period("period"))


def reading_problem(areas: DataFrame | None = None) -> Column:
    """Reason a parsed reading is rejected (needs column ``_known_area`` when areas are checked)."""
    reason = F.when(F.col("ts").isNull(), F.lit("unparsable_period"))
    if areas is not None:
        reason = reason.when(~F.col("_known_area"), F.lit("unknown_area"))
    return reason.when(~F.col("type").isin(*MEASURES), F.lit("unknown_type"))


def validate_readings(parsed: DataFrame, areas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed readings into (valid, quarantine-with-reason).

    Valid rows parse, name a known area and a known measure type. The area
    list is joined without a broadcast hint: the planner broadcasts it when
    its measured size is under the broadcast threshold (the usual case) and
    shuffles both sides otherwise, since the list has no fixed bound.
    """
    codes = areas.select(F.col("area_code").alias("respondent"), F.lit(True).alias("_known_area"))
    tagged = (parsed.join(codes, "respondent", "left")
              .withColumn("_known_area", F.coalesce("_known_area", F.lit(False)))
              .withColumn("reason", reading_problem(areas)))
    valid = (tagged.where(F.col("reason").isNull())
             .select("reading_id", "respondent", "type", "ts", "value", "loaded_at"))
    bad = tagged.where(F.col("reason").isNotNull()).drop("_known_area")
    return valid, bad


def _winner() -> Column:
    return F.max(F.struct("loaded_at", "reading_id", "value")).alias("_w")


CELL_KEYS = ["respondent", "type", "ts"]


def latest_readings(parsed: DataFrame) -> DataFrame:
    """One current reading per cell, with the number of parsed rows of the cell.

    ``max`` over ``(loaded_at, reading_id, value)`` picks the winning row in a
    single partial-then-final aggregate; a winning null value stays null.
    """
    cells = (parsed.where(F.col("ts").isNotNull()).groupBy(*CELL_KEYS)
             .agg(_winner(), F.count(F.lit(1)).alias("n_versions")))
    return cells.select(*CELL_KEYS, "_w.value", "_w.loaded_at", "_w.reading_id",
                        F.col("n_versions").cast("bigint"))


def merge_cells(cells: DataFrame) -> DataFrame:
    """Merge the current cells of several loads; the later ``(loaded_at, reading_id)`` wins.

    ``cells`` has the columns of :func:`latest_readings`; version counts add up.
    """
    merged = cells.groupBy(*CELL_KEYS).agg(_winner(), F.sum("n_versions").alias("n_versions"))
    return merged.select(*CELL_KEYS, "_w.value", "_w.loaded_at", "_w.reading_id",
                         F.col("n_versions").cast("bigint"))


def _whole_hour_ceil(c: Column) -> Column:
    trunc = F.date_trunc("hour", c).cast("timestamp_ntz")
    return F.when(trunc == c, trunc).otherwise(trunc + _one_hour())


def cube_axis(cells: DataFrame, areas: DataFrame, measure_type: str = "NG",
              start: str | None = None, end: str | None = None) -> DataFrame:
    """Every (respondent, ts) of the cube: known areas with a reading of the type,
    every whole hour from the type's first to last reading, cut to ``[start, end)``.
    """
    codes = areas.select(F.col("area_code").alias("respondent"), "eastern_offset_hours")
    typed = cells.where(F.col("type") == measure_type).join(codes, "respondent")
    span = typed.groupBy("type").agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    lo, hi = _whole_hour_ceil(F.col("_lo")), F.date_trunc("hour", F.col("_hi")).cast("timestamp_ntz")
    if start is not None:
        lo = F.greatest(lo, F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        hi = F.least(hi, F.lit(end).cast("timestamp_ntz") - _one_hour())
    series = typed.select("respondent", "type", "eastern_offset_hours").distinct()
    bounds = span.select("type", lo.alias("_lo"), hi.alias("_hi")).where(F.col("_lo") <= F.col("_hi"))
    return (series.join(F.broadcast(bounds), "type")
            .select("respondent", "eastern_offset_hours",
                    F.explode(F.sequence("_lo", "_hi", _one_hour())).alias("ts")))


def hourly_cube(cells: DataFrame, areas: DataFrame, measure_type: str = "NG",
                start: str | None = None, end: str | None = None,
                align: bool = False) -> DataFrame:
    """Dense area-by-hour cube ``(respondent, ts, value)`` of one measure.

    With ``align`` each area's series is shifted by its clock offset k (hours
    behind Eastern time): the value at hour t is the cell at t + k, null where
    t + k has no cell. The shift is applied to the cells' timestamps before the
    join, so alignment costs no extra pass over the cube.
    """
    axis = cube_axis(cells, areas, measure_type, start, end)
    vals = cells.where(F.col("type") == measure_type).select("respondent", "ts", "value")
    if align:
        offsets = areas.select(F.col("area_code").alias("respondent"), F.col("eastern_offset_hours").alias("_k"))
        vals = (vals.join(offsets, "respondent")
                .select("respondent", (F.col("ts") - F.make_dt_interval(hours=F.col("_k"))).alias("ts"), "value"))
    if start is not None:
        vals = vals.where(F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        vals = vals.where(F.col("ts") < F.lit(end).cast("timestamp_ntz"))
    return axis.join(vals, ["respondent", "ts"], "left").select("respondent", "ts", "value")


def daily_rollup(cube: DataFrame) -> DataFrame:
    """Per series and calendar day: sum of non-null values (0 if none) and non-null hours."""
    return (cube.groupBy("respondent", F.to_date("ts").alias("day"))
            .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"),
                 F.count("value").alias("n_hours")))


def daily_mean(daily: DataFrame) -> DataFrame:
    """Mean daily total across the series, series with total 0 included."""
    return daily.groupBy("day").agg(F.avg("total").alias("mean_net_generation"))


def hour_range(first: int, last: int) -> list[int]:
    """Hours of day from ``first`` to ``last`` inclusive; a range may cross midnight."""
    return [(first + i) % 24 for i in range((last - first) % 24 + 1)]


def hour_profile(cube: DataFrame, periods: dict[str, tuple[int, int]],
                 divisor: str = "series") -> DataFrame:
    """Mean profile by hour of day over named hour ranges.

    For each series and kept hour of day, total is the sum of non-null values
    (0 if none). ``mean_demand`` is the mean over series of ``total / d`` where
    d is the number of series (``divisor='series'``) or of days
    (``divisor='days'``). ``ordinal`` is the 1-based position in the range.
    """
    rows = [(h, name, i + 1) for name, (a, b) in periods.items() for i, h in enumerate(hour_range(a, b))]
    hours = cube.sparkSession.createDataFrame(rows, "hour int, period string, ordinal int")
    per = (cube.withColumn("hour", F.hour("ts")).join(F.broadcast(hours), "hour")
           .groupBy("respondent", "hour", "period", "ordinal")
           .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"),
                F.count(F.lit(1)).alias("_days")))
    # The cube is dense, so every series has one row per kept hour: the number
    # of series is the group size, and the number of days is each series' count.
    if divisor == "series":
        mean = F.avg("total") / F.count(F.lit(1))
    elif divisor == "days":
        mean = F.avg(F.col("total") / F.col("_days"))
    else:
        raise ValueError(f"unknown divisor {divisor!r}")
    return (per.groupBy("hour", "period", "ordinal").agg(mean.alias("mean_demand"))
            .select(F.col("hour").cast("int"), "period", F.col("ordinal").cast("int"), "mean_demand"))


def hour_totals(cube: DataFrame, hours: list[int]) -> DataFrame:
    """One row per series with a column ``hHH`` for each listed hour of day: the sum of its non-null values, or 0."""
    return cube.groupBy("respondent").agg(*[
        F.coalesce(F.sum(F.when(F.hour("ts") == h, F.col("value"))), F.lit(0.0)).alias(f"h{h:02d}") for h in hours])


def energy_balance(cells: DataFrame, areas: DataFrame) -> DataFrame:
    """Net generation against demand for every area, interconnect and all, by day, month and all.

    Only hours with both values of an area count. They are summed per area and
    day first, so the nine combinations of levels are formed from few rows.
    """
    value = {t: F.max(F.when(F.col("type") == t, F.col("value"))) for t in MEASURES}
    both = (cells.where(F.col("type").isin(*MEASURES)).groupBy("respondent", "ts")
            .agg(value["NG"].alias("ng"), value["D"].alias("d")).where("ng IS NOT NULL AND d IS NOT NULL"))
    daily = (both.groupBy(F.col("respondent").alias("area_code"), F.to_date("ts").cast("string").alias("day"))
             .agg(F.sum("ng").alias("ng"), F.sum("d").alias("d"), F.count(F.lit(1)).alias("n"))
             .join(areas.select("area_code", "interconnect"), "area_code"))

    def levels(**named: Column) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(k).alias("level"), c.alias("name")) for k, c in named.items()]))

    placed = daily.select("day", "ng", "d", "n", levels(
        area=F.col("area_code"), interconnect=F.col("interconnect"), all=F.lit("all")).alias("place"))
    timed = placed.select("place", "ng", "d", "n", levels(
        day=F.col("day"), month=F.substring("day", 1, 7), all=F.lit("all")).alias("time"))
    total = timed.groupBy("place", "time").agg(
        F.sum("ng").alias("generation"), F.sum("d").alias("demand"), F.sum("n").alias("n_hours"))
    return total.select(F.col("place.level").alias("place_level"), F.col("place.name").alias("place"),
                        F.col("time.level").alias("time_level"), F.col("time.name").alias("period"),
                        "generation", "demand", F.round(F.col("generation") - F.col("demand"), 3).alias("balance"),
                        F.col("n_hours").cast("bigint"))


def restatements(readings: DataFrame, publish_after_hours: int = 24) -> DataFrame:
    """Daily totals of each area as first published and as they are now.

    A day is published ``publish_after_hours`` after its end in Eastern
    standard time, from the readings loaded by then. Both states of an hour
    come from one aggregate over its readings.
    """
    day = F.to_date("ts")
    published = (F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long") + 1) * 86400 + (
        5 + publish_after_hours) * 3600
    reading = F.struct("loaded_at", "reading_id", "value")
    hours = readings.groupBy("respondent", "ts").agg(
        F.max(reading).alias("now"),
        F.max(F.when(F.unix_micros("loaded_at") <= published * 1_000_000, reading)).alias("first"))
    first, now = F.col("first.value"), F.col("now.value")
    daily = hours.groupBy("respondent", day.alias("day")).agg(
        F.coalesce(F.sum(first), F.lit(0.0)).alias("first_total"), F.coalesce(F.sum(now), F.lit(0.0)).alias("final_total"),
        F.count(F.when(~first.eqNullSafe(now), 1)).alias("n_changed"))
    return daily.select("respondent", "day", "first_total", "final_total",
                        F.round(F.col("final_total") - F.col("first_total"), 3).alias("change"), "n_changed")


def fit_trend(profile: DataFrame, fits: dict[str, Column], x: str = "ordinal",
              y: str = "mean_demand") -> DataFrame:
    """Ordinary least squares ``y = intercept + slope * x`` per named row subset."""
    parts = [profile.where(cond).agg(F.regr_intercept(y, x).alias("intercept"),
                                     F.regr_slope(y, x).alias("slope"),
                                     F.count(F.lit(1)).alias("n"))
             .select(F.lit(name).alias("fit"), "intercept", "slope", "n")
             for name, cond in fits.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def series_matrix(daily: DataFrame, days: list[str]) -> DataFrame:
    """Daily totals as one row per series with one column per listed day."""
    return (daily.withColumn("_d", F.date_format("day", "yyyy-MM-dd"))
            .groupBy("type", "respondent").pivot("_d", days).agg(F.first("total")))


def _wall_seconds(ts: Column) -> Column:
    """Seconds from 1970 to a wall-clock time, whatever the session's time zone."""
    return (F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 86400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


def readings_quality(parsed: DataFrame, latest: DataFrame) -> DataFrame:
    """Per respondent and type: rows, unparsed hours, nulls, revised cells, late rows, missing hours.

    A row is late when loaded more than 24 hours after its hour ended, the
    hour read as UTC-5. Missing hours are whole hours between the first and
    last parsed hour with no parsed row.
    """
    day_after = _wall_seconds(F.col("ts")) + (5 + 24) * 3600
    late = F.col("ts").isNotNull() & (F.unix_micros("loaded_at") > day_after * 1_000_000)
    rows = parsed.groupBy("respondent", "type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("n_unparsed"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_value"),
        F.count(F.when(late, 1)).alias("n_late"))
    cells = latest.groupBy("respondent", "type").agg(
        F.count(F.when(F.col("n_versions") > 1, 1)).alias("n_revised"),
        F.count(F.when(_wall_seconds(F.col("ts")) % 3600 == 0, 1)).alias("_hours"),
        F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    whole_hours = F.floor(_wall_seconds(F.col("_hi")) / 3600) - F.ceil(_wall_seconds(F.col("_lo")) / 3600) + 1
    missing = F.when(F.col("_lo").isNotNull(), whole_hours - F.col("_hours")).otherwise(F.lit(0))
    return (rows.join(cells, ["respondent", "type"], "left")
            .select("respondent", "type", F.col("n_rows").cast("bigint"), F.col("n_unparsed").cast("bigint"),
                    F.col("n_null_value").cast("bigint"), F.coalesce("n_revised", F.lit(0)).cast("bigint").alias("n_revised"),
                    F.col("n_late").cast("bigint"), missing.cast("bigint").alias("n_missing_hours")))


def unpivot_wide(wide: DataFrame, id_col: str, series: dict[str, tuple[str, str]]) -> DataFrame:
    """Wide export (one column per area and measure) to long ``(respondent, type, period, value)``.

    ``series`` maps each value column to its ``(respondent, type)``. Missing
    values are kept as nulls (``DataFrame.unpivot`` keeps them, unlike SQL
    UNPIVOT).
    """
    long = wide.unpivot([id_col], list(series), "_col", "value")
    keys = wide.sparkSession.createDataFrame([(c, r, t) for c, (r, t) in series.items()],
                                             "_col string, respondent string, type string")
    return (long.join(F.broadcast(keys), "_col")
            .select("respondent", "type", F.col(id_col).alias("period"), F.col("value").try_cast("double")))
