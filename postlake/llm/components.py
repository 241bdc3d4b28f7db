"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.session import written


def _towards_lowest(edges: DataFrame) -> DataFrame:
    """Tie every neighbour above a node to the lowest node next to it."""
    both = edges.union(edges.select("low", "node")).toDF("at", "next")
    lowest = both.groupBy("at").agg(F.min("next").alias("low")).select("at", F.least("at", "low").alias("low"))
    return both.filter("next > at").join(lowest, "at").select(F.col("next").alias("node"), "low").distinct()


def _lowest_only(edges: DataFrame) -> DataFrame:
    """Tie a node and its lower neighbours to the lowest of them."""
    lowest = edges.groupBy("node").agg(F.min("low").alias("lowest"))
    others = edges.join(lowest, "node").filter("low > lowest").select(F.col("low").alias("node"), "lowest")
    return lowest.union(others).toDF("node", "low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, whose two columns hold comparable ids.

    ``component`` is the smallest node that can be reached.  Two star
    contractions alternate until the edges stop changing, which takes a number
    of turns that grows with the logarithm of the longest chain.  Edges stay in
    shared storage between turns; only their count and checksum reach the driver.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = written(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                    .filter("node <> low").distinct())
    state = None
    while True:
        edges = written(_lowest_only(_towards_lowest(edges)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    found = edges.select("node", F.col("low").alias("component"))
    return found.union(found.select("component", "component").distinct())
