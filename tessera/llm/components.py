"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (u, v) to the smallest node of its component: (node, root).

    Each round hangs every node's larger neighbours below its smallest
    neighbour, then does the same with its smaller ones.  The edges become
    stars around the roots after a number of rounds that grows with the
    logarithm of the longest path.  Minima are aggregated before they are
    shuffled, and a hub's rows meet its minimum in a join that Spark can split.
    No edges give no rows; loops and repeated edges change nothing.
    """
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct()
    edges, state = cut_lineage(edges), None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        state = seen
        both = edges.union(edges.select("v", "u"))
        low = _smallest(both).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = _smallest(large)
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct("u", F.col("m").alias("v")))).alias("e")).select("e.*").where("u <> v")
        edges = cut_lineage(small.distinct())
