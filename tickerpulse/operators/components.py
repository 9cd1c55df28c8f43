"""Connected components of a graph given as an edge table.

Alternating large-star and small-star steps re-hang every node on the smallest node it can see,
which halves long chains each round instead of walking them link by link. Every step is a grouped
minimum and a join, so no node's neighbours are ever gathered in one place, and each round is
checkpointed to the shared folder so that a lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.session import cut_lineage


def _star(edges: DataFrame) -> DataFrame:
    """One large-star step, then one small-star step; edges point from a node to a smaller one."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    centre = both.groupBy("node").agg(F.min("low").alias("_m"))
    # Every larger neighbour of a node moves to the smallest one.
    large = both.join(centre, "node").where("low > node").select(F.col("low").alias("node"), F.least("_m", "node").alias("low"))
    lowest = large.groupBy("node").agg(F.min("low").alias("_m"))
    moved = F.array(F.struct("node", F.col("_m").alias("low")), F.struct(F.col("low").alias("node"), F.col("_m").alias("low")))
    return large.join(lowest, "node").select(F.inline(moved)).where("node > low").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that has a link to another; component is its smallest node.

    Runs until a round changes nothing. Rows with a null end and loops are ignored.
    """
    current = cut_lineage(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct()
    )
    mark = None
    while True:
        seen = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first()
        if tuple(seen) == mark:
            break
        mark = tuple(seen)
        current = cut_lineage(_star(current))
    return current.select("node", F.col("low").alias("component")).unionByName(
        current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
