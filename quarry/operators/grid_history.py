"""Series of readings seen over time: what was known when, unusual hours, and estimates for missing ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.grid import CELL_KEYS, _wall_seconds

_DAY = 86_400
_EPOCH = "1970-01-01"


def _est_date(micros: Column) -> Column:
    """The calendar date in Eastern standard time (UTC-5) of microseconds since 1970."""
    return F.date_add(F.lit(_EPOCH).cast("date"), F.floor((micros / 1_000_000 - 5 * 3600) / _DAY).cast("int"))


def vintages(readings: DataFrame) -> DataFrame:
    """``(type, respondent, day, as_of, total, n_hours)``: daily totals as known at the end of every later day.

    Each hour's value is carried forward from one load to the next, and only
    its changes are summed up, so the readings are not copied for every date.
    Changes are added as decimal numbers, which leaves no rounding behind.
    Values beyond nine decimals are rounded.
    """
    loaded = F.unix_micros("loaded_at")
    day = F.to_date("ts")
    # A row loaded at the very end of a day belongs to it.
    known = readings.withColumn("as_of", F.greatest(_est_date(loaded - 1), day))
    loads = known.groupBy(*CELL_KEYS, "as_of").agg(F.max(F.struct("loaded_at", "reading_id", "value")).alias("last"))
    order = Window.partitionBy(*CELL_KEYS).orderBy("as_of")
    carried = loads.withColumn("now", F.max("last").over(order)["value"].cast("decimal(28,9)"))
    before = F.lag("now").over(order)
    changes = carried.select("type", "respondent", day.alias("day"), "as_of",
                             (F.coalesce("now", F.lit(0)) - F.coalesce(before, F.lit(0))).alias("change"),
                             (F.col("now").isNotNull().cast("int") - before.isNotNull().cast("int")).alias("hours"))
    last = readings.agg(_est_date(F.max(loaded)).alias("last")).first()["last"]
    # A day's first row is that of its own date, even if nothing was loaded by then.
    first = changes.select("type", "respondent", "day").distinct().select(
        "*", F.col("day").alias("as_of"), F.lit(0).cast("decimal(29,9)").alias("change"), F.lit(0).alias("hours"))
    summed = changes.unionByName(first).groupBy("type", "respondent", "day", "as_of").agg(
        F.sum("change").alias("change"), F.sum("hours").alias("hours"))
    by_date = Window.partitionBy("type", "respondent", "day").orderBy("as_of")
    so_far = summed.where(F.col("as_of") <= F.lit(last)).select(
        "type", "respondent", "day", "as_of", F.sum("change").over(by_date).cast("double").alias("total"),
        F.sum("hours").over(by_date).alias("n_hours"), F.lead("as_of").over(by_date).alias("next"))
    # A total stays as it is until the next load. Dates without one are filled in last, so they are never shuffled.
    until = F.coalesce(F.date_sub("next", 1), F.lit(last).cast("date"))
    return so_far.select("type", "respondent", "day", F.explode(F.sequence("as_of", until)).alias("as_of"), "total", "n_hours")


def _median(values: Column) -> Column:
    """The median of a sorted array; for an even number of values, the mean of the middle two."""
    n = F.size(values)
    return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2


def spikes(cells: DataFrame, weeks: int = 4, least: int = 4, times: float = 5.0, share: float = 0.5) -> DataFrame:
    """``(respondent, type, ts, value, usual, deviation)``: hours far from the same hour of the weeks around them.

    ``usual`` is the median of the series' values at the same hour of the week
    up to ``weeks`` weeks before and after, ``deviation`` the median distance of
    these values from it. A value is far if it is more than ``times`` deviations
    and more than the ``share`` of ``usual`` away. Hours with fewer than
    ``least`` such values are not judged.
    """
    second = _wall_seconds(F.col("ts"))
    placed = cells.where("value IS NOT NULL").select("respondent", "type", "ts", "value", second.alias("at"))
    # All rows of a frame lie whole weeks apart, so it holds 2 * weeks + 1 at most.
    around = (Window.partitionBy("respondent", "type", F.col("at") % (7 * _DAY)).orderBy("at")
              .rangeBetween(-7 * _DAY * weeks, 7 * _DAY * weeks))
    near = placed.withColumn("near", F.collect_list(F.struct("at", "value")).over(around))
    others = F.filter("near", lambda n: n["at"] != F.col("at"))
    judged = near.withColumn("near", F.array_sort(F.transform(others, lambda n: n["value"]))).where(F.size("near") >= least)
    judged = judged.withColumn("usual", _median(F.col("near")))
    judged = judged.withColumn("near", F.array_sort(F.transform("near", lambda v: F.abs(v - F.col("usual")))))
    judged = judged.withColumn("deviation", _median(F.col("near")))
    distance = F.abs(F.col("value") - F.col("usual"))
    return judged.where((distance > times * F.col("deviation")) & (distance > share * F.abs("usual"))).select(
        "respondent", "type", "ts", "value", "usual", "deviation")


def _estimate(value: Column) -> Column:
    """An estimate of every hour of a dense series from its other hours.

    The median of the same hour one day and one week before and after, which a
    single spike cannot move. Where none of the four is known, the line between
    the last known hour before and the first one after; at the ends, the nearer.
    """
    series = Window.partitionBy("type", "respondent").orderBy("ts")
    same_hour = F.array_sort(F.array_compact(F.array(*[F.lag(value, h).over(series) for h in (-168, -24, 24, 168)])))
    known = F.when(value.isNotNull(), F.struct(F.col("hour"), value.alias("value")))
    before = F.last(known, ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1))
    # Read backwards, the next known hour is the last one so far: one pass, where a frame up to the end of the series
    # would be read again for every hour.
    backwards = Window.partitionBy("type", "respondent").orderBy(F.desc("ts"))
    after = F.last(known, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    part = (F.col("hour") - before["hour"]) / (after["hour"] - before["hour"])
    line = before["value"] + part * (after["value"] - before["value"])
    return F.coalesce(_median(same_hour), line, before["value"], after["value"])


def fill_gaps(cube: DataFrame, test_every: int = 53, test_hours: int = 3) -> DataFrame:
    """``(type, respondent, ts, value, source, test_estimate)``: a dense cube with its missing hours estimated.

    Known values stay as they are. Of every ``test_every`` hours, the first
    ``test_hours`` are test hours: ``test_estimate`` is what the method says of
    them if it sees none of them, in any series.
    """
    first = cube.groupBy("type").agg(F.min(_wall_seconds(F.col("ts"))).alias("start"))
    hours = cube.join(F.broadcast(first), "type").withColumn("hour", (_wall_seconds(F.col("ts")) - F.col("start")) / 3600)
    test = F.col("value").isNotNull() & (F.col("hour") % test_every < test_hours)
    hours = hours.withColumn("seen", F.when(~test, F.col("value")))
    return hours.select(
        "type", "respondent", "ts", F.coalesce("value", _estimate(F.col("value"))).alias("value"),
        F.when(F.col("value").isNotNull(), "known").otherwise("estimated").alias("source"),
        F.when(test, _estimate(F.col("seen"))).alias("test_estimate"))


def forecast_days(readings: DataFrame, days: list[date], weeks: int = 4) -> DataFrame:
    """``(respondent, ts, forecast)``: every hour of ``days``, from what was loaded before the day began in Eastern time.

    ``readings`` are parsed readings of one measure. The forecast is the median
    of the same hour of the week over the last ``weeks`` weeks; without any,
    that of the same hour of day; without these, the mean of all the area's
    readings. Of an hour reported several times, the latest value known by then
    counts. Areas without a value by then have no rows.
    """
    midnight = F.unix_date("day").cast("long") * _DAY + 5 * 3600
    known = (readings.where("value IS NOT NULL").withColumn("day", F.explode(F.array(*map(F.lit, days))))
             .where(F.unix_micros("loaded_at") < midnight * 1_000_000))
    before = F.datediff("day", F.to_date("ts"))
    cells = (known.where(before.between(1, 7 * weeks)).groupBy("respondent", "day", "ts")
             .agg(F.max(F.struct("loaded_at", "reading_id", "value"))["value"].alias("value")))
    usual = cells.groupBy("respondent", "day", F.hour("ts").alias("hour")).agg(
        F.median(F.when(before % 7 == 0, F.col("value"))).alias("weekly"), F.median("value").alias("daily"))
    hours = known.groupBy("respondent", "day").agg(F.avg("value").alias("mean")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    ts = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))
    return hours.join(usual, ["respondent", "day", "hour"], "left").select(
        "respondent", ts.alias("ts"), F.coalesce("weekly", "daily", "mean").alias("forecast"))
