"""Connected components of a table of links, by alternating star contractions.

Every round links each node's neighbours to its smallest neighbour, first the
larger ones and then the smaller ones, until every component is a star around
its smallest node. A round is two grouped minimums and two joins; no group is
ever gathered in one place, and the number of rounds grows with the logarithm
of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import run_dir
from quarry.sources.files import write_table


def _written(links: DataFrame) -> DataFrame:
    return write_table(links, run_dir(links.sparkSession, "components"))


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    """``(near, root)``: the smallest among each node and the nodes it links to."""
    return links.groupBy("near").agg(F.least(F.col("near"), F.min("far")).alias("root"))


def _contract_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour; ``links`` holds both directions."""
    return (links.where("far > near").join(_smallest_neighbours(links), "near")
            .select(F.col("far").alias("near"), F.col("root").alias("far")))


def _contract_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; ``links`` point to smaller nodes."""
    smallest = _smallest_neighbours(links)
    return (links.join(smallest, "near").select(F.col("far").alias("near"), F.col("root").alias("far"))
            .union(smallest.select("near", F.col("root").alias("far"))).where("near != far").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; the component is its smallest node.

    Links are undirected and may repeat; links with a null end and links of a
    node to itself are ignored.
    """
    edges = _written(links.select(F.greatest("a", "b").alias("near"), F.least("a", "b").alias("far"))
                   .where("a IS NOT NULL AND b IS NOT NULL AND a != b").distinct())
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("near", "far").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark = now
        both = edges.union(edges.select("far", "near"))
        edges = _written(_contract_smaller(_contract_larger(both)))
    roots = edges.select(F.col("far").alias("node")).distinct()
    return (edges.select(F.col("near").alias("node"), F.col("far").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
