"""Streaming jobs: stopped and restarted part way, they end at the batch result."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from quarry.operators import grid as gops
from quarry.operators import ratings as rops
from quarry.sources.tables import SCHEMAS
from quarry.streaming import grid_cells, rating_histograms

T0 = dt.datetime(2021, 2, 1, 12)


def _readings(spark):
    # Made-up readings: revisions, a tie on loaded_at, a late null, bad hours.
    rows = [
        (1, "05:00 EST 02/07/2021", "AAAA", "NG", 10.0, T0),
        (2, "06:00 EST 02/07/2021", "AAAA", "NG", 11.0, T0),
        (3, "5:00 EST 2/7/2021", "AAAA", "NG", 12.0, T0 + dt.timedelta(days=3)),
        (4, "05:00 EDT 02/07/2021", "AAAA", "NG", 13.0, T0),
        (5, "06:00 EST 02/07/2021", "AAAA", "NG", 14.0, T0),
        (6, "07:00 EST 02/07/2021", "BBBB", "D", 1.0, T0 + dt.timedelta(days=9)),
        (7, "07:00 EST 02/07/2021", "BBBB", "D", None, T0 + dt.timedelta(days=10)),
        (8, "", "BBBB", "D", 2.0, T0),
        (9, "07:00 EST 02/07/2021", "BBBB", "D", 5.0, T0 + dt.timedelta(days=2)),
    ]
    return spark.createDataFrame(rows, SCHEMAS["grid_readings"])


def _land(df, path, ids):
    df.where(F.col("reading_id").isin(ids)).coalesce(1).write.mode("append").parquet(path)


def test_current_cells_survive_restart(spark):
    run = tempfile.mkdtemp(prefix="quarry-test-")
    raw = _readings(spark)

    def start():
        stream = spark.readStream.schema(SCHEMAS["grid_readings"]).option("maxFilesPerTrigger", 1) \
            .parquet(f"{run}/landing")
        return grid_cells.start_current_cells(stream, f"{run}/changes", f"{run}/bad", f"{run}/cp")

    _land(raw, f"{run}/landing", [1, 2, 3])
    _land(raw, f"{run}/landing", [4, 5])
    grid_cells.run_to_end(start())
    _land(raw, f"{run}/landing", [6, 7, 8])
    _land(raw, f"{run}/landing", [9])
    grid_cells.run_to_end(start())
    grid_cells.run_to_end(start())
    got = sorted(map(tuple, grid_cells.current_cells(spark, f"{run}/changes").collect()))
    want = sorted(map(tuple, gops.latest_readings(gops.parse_readings(raw)).drop("n_versions").collect()))
    assert got == want
    by_key = {(r[0], r[2].hour): (r[3], r[5]) for r in got}
    assert by_key[("AAAA", 5)] == (12.0, 3)
    assert by_key[("AAAA", 6)] == (14.0, 5)
    assert by_key[("BBBB", 7)] == (None, 7)
    bad = spark.read.parquet(f"{run}/bad")
    assert sorted(r.reading_id for r in bad.collect()) == [4, 8]


def test_rating_histograms_survive_restart(spark):
    run = tempfile.mkdtemp(prefix="quarry-test-")
    ratings = spark.createDataFrame(
        [(1, "a", 5), (1, "a", 5), (1, "b", 0), (2, "a", None), (3, "", 7), (9, "a", 1), (2, "x\n", 3)],
        SCHEMAS["book_ratings"])
    readers = spark.createDataFrame([(1, "x", None), (2, "y", 30.0), (3, "z", None)], SCHEMAS["readers"])
    tagged = ratings.withColumn("_c", F.monotonically_increasing_id() % 3)

    def land(c):
        tagged.where(F.col("_c") == c).drop("_c").coalesce(1).write.mode("append").parquet(f"{run}/landing")

    def start():
        stream = spark.readStream.schema(SCHEMAS["book_ratings"]).option("maxFilesPerTrigger", 1) \
            .parquet(f"{run}/landing")
        return rating_histograms.start_rating_counts(stream, readers, f"{run}/changes", f"{run}/cp")

    land(0)
    start().awaitTermination()
    land(1)
    land(2)
    start().awaitTermination()
    got = sorted(map(tuple, rating_histograms.histograms(spark, f"{run}/changes").collect()))
    users = [("user",) + tuple(r) for r in rops.frequency_histogram(ratings, "user_id", readers).collect()]
    books = [("book",) + tuple(r) for r in rops.frequency_histogram(ratings, "isbn").collect()]
    assert got == sorted(users + books)
