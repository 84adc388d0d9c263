"""How many baskets contain each of a given list of itemsets, whatever their frequency.

The itemsets must be closed under taking prefixes of their sorted labels, as any list of
frequent itemsets is. Baskets are first reduced to distinct label sets with a weight
(partial aggregation, so a basket repeated a billion times is one row). Then each basket
is extended level by level: a basket containing itemset ``P`` contains ``P + [x]`` when it
holds a label ``x`` sorting after ``P``'s last and ``P + [x]`` is listed. The work grows
with the true number of (basket, contained itemset) pairs, never with all pairs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smartfleet import storage


def containment_counts(baskets: DataFrame, itemsets: DataFrame,
                       items_col: str = "items") -> DataFrame:
    """``(itemset, contained)`` for every listed itemset contained in some basket.

    ``itemsets`` has one column ``itemset``: labels sorted ascending and joined by a space.
    """
    # Small and cheap to recompute from its input: kept in memory, not checkpointed.
    listed = (itemsets.select("itemset", F.split("itemset", " ").alias("labels"))
              .select("itemset", F.size("labels").alias("k")).distinct()
              .persist(StorageLevel.MEMORY_AND_DISK))
    max_k = listed.agg(F.max("k")).first()[0]
    if not max_k:
        return listed.select("itemset", F.lit(0).cast("long").alias("contained")).limit(0)
    vocabulary = listed.where(F.col("k") == 1).select(F.col("itemset").alias("item"))
    distinct = storage.checkpoint(
        baskets.select(F.array_sort(F.array_distinct(items_col)).alias("b"))
        .groupBy("b").agg(F.count("*").alias("w"))
        .withColumn("bid", F.monotonically_increasing_id()))
    # Derived from the checkpointed distinct baskets, so recomputing it is deterministic.
    labels = (distinct.select("bid", F.explode("b").alias("item"))
              .join(vocabulary, "item", "left_semi").persist(StorageLevel.MEMORY_AND_DISK))
    level = storage.checkpoint(
        labels.select("bid", F.col("item").alias("itemset"), F.col("item").alias("last")))
    found = [level]
    for k in range(2, max_k + 1):
        wanted = listed.where(F.col("k") == k).select("itemset")
        level = (level.join(labels.withColumnRenamed("item", "next"), "bid")
                 .where(F.col("next") > F.col("last"))
                 .select("bid", F.concat_ws(" ", "itemset", "next").alias("itemset"),
                         F.col("next").alias("last"))
                 .join(wanted, "itemset", "left_semi"))
        level = storage.checkpoint(level)
        if level.isEmpty():
            break
        found.append(level)
    pairs = found[0]
    for f in found[1:]:
        pairs = pairs.unionByName(f)
    # Every level is checkpointed, so the in-memory inputs are no longer needed.
    labels.unpersist()
    listed.unpersist()
    return (pairs.join(distinct.select("bid", "w"), "bid")
            .groupBy("itemset").agg(F.sum("w").alias("contained")))
