"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.session import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest one around it.

    With ``larger``, a node ties its larger neighbours; else it ties itself and
    its smaller ones.  Both keep the components as they are.
    """
    if larger:
        around = links.select("node", "near").union(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    else:
        around = links.select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near"))
    lowest = around.groupBy("node").agg(F.min("near").alias("lowest")).withColumn("lowest", F.least("node", "lowest"))
    tied = around.join(lowest, "node")
    if larger:
        tied = tied.where("near > node").select(F.col("near").alias("node"), F.col("lowest").alias("near"))
    else:
        tied = tied.select(F.col("near").alias("node"), F.col("lowest").alias("near")).union(
            lowest.select("node", F.col("lowest").alias("near")))
    return tied.where("node != near").distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none of its own."""
    ends = links.select(F.col("node").alias("id"), F.lit(1).alias("own")).union(links.select("near", F.lit(0)))
    return ends.groupBy("id").agg(F.sum("own").alias("own"), F.min("own").alias("least")).where("own > 1 OR own = 1 AND least = 0").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link.

    ``links`` has two columns of node ids in any order; loops, repeated and
    reversed links are fine, links with a null are ignored.  Returns ``node``
    and ``component``, the smallest node that can be reached.  Each step keeps
    at most as many links as there were; steps stop when every component is a
    star around its smallest node.
    """
    one, two = links.columns
    links = links.select(F.col(one).alias("node"), F.col(two).alias("near")).where("node != near").distinct()
    while True:
        links = materialize(_star(_star(links, larger=True), larger=False), "components")
        if _all_stars(links):
            return links.select("node", F.col("near").alias("component")).union(
                links.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct())
