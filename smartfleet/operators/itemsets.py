"""Frequent itemsets of baskets, whole or per group, on ``pyspark.ml.fpm.FPGrowth``.

An itemset is frequent when at least ``ceil(min_support * n)`` of the ``n`` baskets
contain it (computed in double, as FPGrowth does). Empty baskets count towards ``n``.

Grouped mining (per offset, per model) fits one FP-Growth over group-tagged labels: a
label ``g<SEP>item`` only ever meets labels of its own group, so every mined itemset lies
within one group and its frequency is counted among that group's baskets only. The fit
threshold is the smallest group threshold; each group's own threshold is applied after.
Groups are fitted in size classes (thresholds within a factor of two), so a small group
never lowers the threshold of a much larger one and the over-mining stays bounded.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smartfleet import storage
from smartfleet.functions.items import itemset_key

# Separates a group tag from a label; it cannot occur in labels or group values.
GROUP_SEP = "\u001f"

ITEMSETS_SCHEMA = T.StructType([
    T.StructField("itemset", T.StringType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("freq", T.LongType()),
    T.StructField("support", T.DoubleType()),
])


def _fpgrowth(baskets: DataFrame, items_col: str, min_support: float) -> DataFrame:
    model = FPGrowth(itemsCol=items_col, minSupport=min_support,
                     minConfidence=1.0).fit(baskets.select(items_col))
    return model.freqItemsets


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.4,
                      items_col: str = "items", materialized: bool = False) -> DataFrame:
    """``(itemset, size, freq, support)`` for every non-empty frequent itemset.

    ``items`` must hold distinct labels and never be null (use the itemizers). FP-Growth
    reads its input several times (counts, then the mining itself, which runs when the
    result is used), so the baskets are checkpointed once unless ``materialized`` says
    they already are; the snapshot table is then scanned once.
    """
    spark = baskets.sparkSession
    if not materialized:
        baskets = storage.checkpoint(baskets.select(items_col))
    n = baskets.count()
    if n == 0:
        return spark.createDataFrame([], ITEMSETS_SCHEMA)
    found = _fpgrowth(baskets.where(F.col(items_col).isNotNull()), items_col, min_support)
    return found.select(
        itemset_key("items").alias("itemset"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("freq"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    )


def group_sizes(baskets: DataFrame, group_col: str, min_support: float) -> DataFrame:
    """Per group its ``baskets``, frequency ``threshold`` and ``size_class``.

    Groups whose thresholds have equally many binary digits form a class: they lie within a
    factor of two, and there are at most 63 classes for any number of groups.
    """
    counts = (baskets.where(F.col(group_col).isNotNull()).groupBy(group_col)
              .agg(F.count("*").alias("baskets")))
    threshold = F.ceil(F.lit(float(min_support)) * F.col("baskets")).cast("long")
    return counts.withColumn("threshold", threshold).withColumn(
        "size_class", F.length(F.bin("threshold")))


def grouped_frequent_itemsets(baskets: DataFrame, group_col: str,
                              min_support: float = 0.4,
                              items_col: str = "items", materialized: bool = False) -> DataFrame:
    """Mine each group of baskets against its own size.

    Returns ``(group_col, itemset, size, freq, support, baskets)`` where ``baskets`` is
    the group's number of baskets, empty ones included. The baskets are checkpointed once
    (unless ``materialized``), as every size class reads them. Group sizes stay in a table;
    only one row per size class reaches the driver.
    """
    spark = baskets.sparkSession
    if not materialized:
        baskets = storage.checkpoint(baskets.select(group_col, items_col))
    sizes = storage.checkpoint(group_sizes(baskets, group_col, min_support))
    classes = sizes.groupBy("size_class").agg(
        F.sum("baskets").alias("total"), F.min("threshold").alias("threshold")).collect()
    if not classes:
        return spark.createDataFrame([], T.StructType(
            [T.StructField(group_col, baskets.schema[group_col].dataType)]
            + ITEMSETS_SCHEMA.fields + [T.StructField("baskets", T.LongType())]))

    def fit(c):
        members = sizes.where(F.col("size_class") == c["size_class"]).select(group_col)
        tagged = baskets.join(members, group_col, "left_semi").select(F.transform(
            F.col(items_col),
            lambda x: F.concat(F.col(group_col).cast("string"), F.lit(GROUP_SEP), x)
        ).alias("items"))
        # FPGrowth applies ceil(support * total); (t - 0.5) / total makes that exactly t.
        found = _fpgrowth(tagged, "items", max(c["threshold"] - 0.5, 0.0) / c["total"])
        return found.select(
            F.substring_index(F.col("items")[0], GROUP_SEP, 1).alias("_group"),
            F.transform("items", lambda x: F.substring_index(x, GROUP_SEP, -1)).alias("items"),
            "freq")

    # Size classes are independent fits; their jobs run side by side on the cluster.
    with ThreadPoolExecutor(max_workers=min(len(classes), 8)) as pool:
        mined = reduce(DataFrame.unionByName, pool.map(fit, classes))
    return (mined.join(sizes.withColumn("_group", F.col(group_col).cast("string")), "_group")
            .where(F.col("freq") >= F.col("threshold"))
            .select(
                F.col(group_col),
                itemset_key("items").alias("itemset"),
                F.size("items").cast("int").alias("size"),
                F.col("freq").cast("long").alias("freq"),
                (F.col("freq") / F.col("baskets").cast("double")).alias("support"),
                F.col("baskets")))
