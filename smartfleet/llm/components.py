"""Connected components of a link table by alternating star contraction.

Each round links every node to the smallest node it knows of, first among all its
neighbours, then among its smaller ones, until every node hangs directly on the smallest
node of its component. Rounds grow with the logarithm of the longest chain. Links stay in
DataFrames and are checkpointed after each round; the only thing the loop reads is a row
count and a checksum. A node with very many links is one skewed join key, which adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smartfleet.storage import checkpoint


def _state(links: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), digest).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, root``: each node's smallest reachable node, for nodes that differ from it.

    ``links`` holds undirected links between values of one sortable type in columns ``a``
    and ``b``; nulls, repeats and links of a node to itself are ignored. The smallest node
    of a component, and nodes without links, have no row.
    """
    links = checkpoint(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("root").alias("node"),
                                              F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low"))
        low = low.select("node", F.least("low", "node").alias("low"))
        wide = (both.join(low, "node").where(F.col("root") > F.col("node"))
                .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        least = wide.groupBy("node").agg(F.min("root").alias("low"))
        moved = (wide.join(least, "node").where(F.col("root") != F.col("low"))
                 .select(F.col("root").alias("node"), F.col("low").alias("root")))
        links = checkpoint(
            moved.unionByName(least.withColumnRenamed("low", "root")).distinct())
        before, state = state, _state(links)
        if state == before:
            break
    return links
