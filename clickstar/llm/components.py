"""Connected components of a link table, in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns a and b, in any direction and with repeats. Every round
    points the neighbours of a node at its smallest neighbour, first the larger ones,
    then the smaller ones; the links turn into stars in a number of rounds that grows
    with the logarithm of the longest path. Nodes with very many links are combined
    before the shuffle and split by the join. Each round is written to the shared
    work folder, so a lost executor costs no earlier round.

    Returns node, component for the nodes that have a link to another one.
    """
    spark = links.sparkSession

    def point(edges: DataFrame, larger: bool) -> DataFrame:
        """Re-attach each node's larger (or smaller) neighbours to the smallest of all it has."""
        sides = edges.select("a", "b")
        if larger:
            sides = sides.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        moved = sides.join(lowest, "a")
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = (moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .unionByName(lowest.select("a", F.col("low").alias("b"))))
        return moved.where("a <> b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = materialize(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before, now = None, state(edges)
    while now != before and now[0]:
        edges = materialize(spark, point(point(edges, larger=True), larger=False), "components")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
