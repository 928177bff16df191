"""Connected components of a large graph by alternating star contraction.

Each round points the larger neighbours of a node at the smallest node it
knows, then does the same for the smaller ones.  The edges turn into stars
around the smallest node of each component after a number of rounds that grows
with the logarithm of the graph.  Minimums are aggregated before they are
joined back, so a hub with many edges is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climstar.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.join(lowest, on="a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(lowest, on="a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """node, root for every node with an edge: ``root`` is the smallest node reachable from it.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type; direction,
    repeats and loops do not matter, and edges with a null end are ignored.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "components")
    before, after = None, _digest(edges)
    while after[0] and before != after:
        edges = stored(_small_star(_large_star(edges)), "components")
        before, after = after, _digest(edges)
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct())
