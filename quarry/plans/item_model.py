"""An item-based model that later ratings bring up to date, without a rebuild from all of them.

The store holds two kinds of rows, written together batch by batch: the rating
cells, and what each pair of books gained in the sums of its cosine. A batch
changes some users. Their old shares are taken out of the sums and their new
ones added; the pairs of all other users stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import recommend as cf
from quarry.sources.batches import add_batch, read_batches
from quarry.sources.files import read_table_if_exists

_CELLS = ["user_id", "isbn", "rating"]
_SUMS = ["_dot", "_ni", "_nj"]
# Sums of ratings that cancel out leave a rounding error below this.
_ROUNDING = 1e-9


def _highest(cells: DataFrame) -> DataFrame:
    return cells.groupBy("user_id", "isbn").agg(F.max("rating").alias("rating"))


def stored_cells(spark: SparkSession, store: str) -> DataFrame:
    """The rating cells of all batches; of a cell rated several times, the highest rating."""
    return _highest(read_batches(spark, store).where("user_id IS NOT NULL").select(*_CELLS))


def _shares(cells: DataFrame, sign: int) -> DataFrame:
    """What the users of these cells add to the sums of each pair of books, or take from them."""
    centred = cf.center_ratings(cells.withColumn("role", F.lit(cf.TRAIN)))
    return cf.item_pair_sums(centred).select("i", "j", *[(sign * F.col(c)).alias(c) for c in _SUMS])


def update_item_model(store: str, cells: DataFrame, batch_id: str) -> bool:
    """Bring the model in ``store`` up to date with rating cells ``(user_id, isbn, rating)``.

    The first batch creates the store. Only users with cells in the batch are
    recomputed. False if the store already has a batch of this id; then nothing
    changes. Cells and sums become part of the store in one step, so a run that
    was cut short can simply be repeated.
    """
    spark = cells.sparkSession
    new = _highest(cells)
    shares = _shares(new, 1)
    if read_table_if_exists(spark, f"{store}/applied") is not None:
        old = stored_cells(spark, store).join(new.select("user_id").distinct(), "user_id", "left_semi")
        shares = _shares(_highest(old.unionByName(new)), 1).unionByName(_shares(old, -1))
        shares = shares.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in _SUMS])
    return add_batch(shares.unionByName(new, allowMissingColumns=True), store, batch_id)


def stored_similarity(spark: SparkSession, store: str) -> DataFrame:
    """``(i, j, sim)`` for all pairs of books with common users, from the sums of all batches."""
    sums = read_batches(spark, store).where("i IS NOT NULL").groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in _SUMS])
    return cf.mirrored_similarity(sums.where(F.sqrt(F.abs(F.col("_ni") * F.col("_nj"))) >= _ROUNDING))


def neighbour_changes(before: DataFrame, after: DataFrame, k: int = 30) -> DataFrame:
    """``(isbn, rank, neighbor_isbn, sim, sim_before)``: the ``k`` nearest books, with each pair's earlier similarity."""
    earlier = before.select(F.col("i").alias("isbn"), F.col("j").alias("neighbor_isbn"), F.col("sim").alias("sim_before"))
    return cf.nearest_items(after, k).join(earlier, ["isbn", "neighbor_isbn"], "left").select(
        "isbn", "rank", "neighbor_isbn", "sim", "sim_before")
