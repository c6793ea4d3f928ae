"""Connected components of a table of links, by joins and aggregates over the links alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrend.sources.store import materialise


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the least of them and itself.

    With ``larger_only``, only neighbours above the node move; otherwise the node
    and its smaller neighbours do.
    """
    near = _both_ways(links) if larger_only else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    if larger_only:
        moved = near.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable from it, for every node that has a link.

    ``links`` has the columns ``a`` and ``b`` of one type that can be ordered;
    direction and repeats do not matter. Alternately moving larger and smaller
    neighbours to the least one turns any component into a star in a number of
    rounds that grows with the logarithm of its size. Each round's links are
    written to the checkpoint folder, so a lost executor repeats one round at most.
    """
    links = materialise(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while True:
        # In a forest of stars no node hangs on two others, and no centre hangs on anything.
        centres = links.select(F.col("b").alias("a")).distinct()
        uneven = links.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a")
        if uneven.union(centres.join(links, "a", "left_semi")).isEmpty():
            break
        links = materialise(spark, _star(_star(links, True), False))
    centres = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        centres.select("node", F.col("node").alias("component"))
    )
