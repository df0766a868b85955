"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.session import cut_lineage


def _hang(links: DataFrame) -> DataFrame:
    """Give every ``node`` of (node, other) its smallest neighbour as ``low``.

    The minimum is aggregated before the join, so a node with very many links is never
    gathered in one task.
    """
    return links.join(links.groupBy("node").agg(F.min("other").alias("low")), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (the smallest node reachable) for every linked node of (a, b).

    Alternates two steps until nothing changes: hang all larger neighbours of a node, then all
    smaller ones, on the smallest neighbour. Every step keeps the components and shortens
    paths, so the number of rounds grows with the logarithm of the longest path. Links to
    null or to the node itself are ignored.
    """
    tree = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                       .distinct())
    before = None
    while True:
        state = tree.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return tree.select("node", F.col("other").alias("component")).union(
                tree.select("other", "other").distinct())
        before = state
        both = tree.union(tree.select("other", "node"))
        large = (_hang(both).where("other > node")
                 .select(F.col("other").alias("node"), F.least("low", "node").alias("other")).distinct())
        small = _hang(large).select(F.explode(F.array(F.struct(F.col("node"), F.col("low").alias("other")),
                                                      F.struct(F.col("other").alias("node"), F.col("low").alias("other")))).alias("link"))
        tree = cut_lineage(small.select("link.*").where("node <> other").distinct())
