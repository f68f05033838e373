"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.runtime import cut_lineage


def _towards_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: link the neighbours of each node to the smallest among them.

    ``links`` has (a, b) with a > b. With ``larger_only`` a node passes on its larger
    neighbours, else itself and its smaller ones.
    """
    if larger_only:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        out = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        out = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", "m"))
    return out.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b); root is its component's smallest node.

    Star contraction: each round is two joins and aggregations, and the number of rounds
    grows with the logarithm of the longest path. Links of a node to itself are ignored, so
    a node without other links has no row.
    """
    work = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
                        ).where("a > b").distinct()
    seen = None
    while True:
        work = cut_lineage(_towards_minimum(_towards_minimum(work, True), False))
        now = work.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            return work.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                work.select("b", "b").distinct())
        seen = now
