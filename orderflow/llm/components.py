"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Small graphs are kept in few parts of about so many edges: each round writes files for every part.
PART_EDGES = 1 << 12


def _both_ways(edges: DataFrame) -> DataFrame:
    """Each edge from either end."""
    ends = F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))
    return edges.select(F.explode(ends).alias("edge")).select("edge.*")


def connected_components(edges: DataFrame, node: str = "a", other: str = "b") -> DataFrame:
    """Give each node of ``edges`` (two long columns) the smallest node that it is connected with.

    Returns ``node, component`` for every node but the smallest of each component. Each round links all larger
    neighbours of a node to its smallest one, then all smaller ones, until every edge names the smallest node of its
    component; the number of rounds grows with the logarithm of the longest path. Rounds are written to the folder in
    ``spark.checkpoint.dir``. Neighbours are never gathered: a node with many edges costs one partial minimum per
    task and a join whose large partitions Spark splits.
    """
    edges = edges.select(F.greatest(node, other).alias("u"), F.least(node, other).alias("v")).filter("u <> v").distinct()
    edges = edges.checkpoint()
    before, number = None, edges.count()
    while True:
        parts = number // PART_EDGES + 1
        both = _both_ways(edges.coalesce(parts))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("edge"))
        # A round never adds edges, so its result fits into as many parts.
        edges = smaller.select("edge.*").filter("u <> v").distinct().coalesce(parts).checkpoint()
        state = edges.agg(
            F.count("*").alias("n"),
            F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h"),
        ).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before, number = state, state["n"]
