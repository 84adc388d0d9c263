"""The run-up to failure: failed drives' last records, numbered back from the newest.

The pre-failure window keeps the newest ``n + 1`` records of every failed drive with at
least ``n`` records (so the oldest offset can hold fewer drives). Offsets count records,
not days, and offset 0 is the newest row even when it follows the failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet import storage
from smartfleet.functions.items import items
from smartfleet.functions.records import as_records
from smartfleet.layout import MINED_COLUMNS, Bin
from smartfleet.operators import cohorts as C
from smartfleet.operators import history as H
from smartfleet.operators.itemsets import grouped_frequent_itemsets
from smartfleet.plans import sql_fragments as Q
from smartfleet.plans.mining import stored_bins
from smartfleet.plans.thresholds import learn_bins
from smartfleet.sources import writers
from smartfleet.sources.tables import read_snapshot_table

WINDOW = 30
MIN_SUPPORT = 0.4


def window_rows(df: DataFrame, n: int = WINDOW) -> DataFrame:
    return H.newest_records(C.failed_drive_history(df), n)


def window_baskets(df: DataFrame, n: int = WINDOW, bins: list[Bin] | None = None) -> DataFrame:
    """The window's records as baskets of labels, with the default bins unless others are given."""
    return window_rows(df, n).select("serial_number", "offset", "date", items(bins))


def pre_failure_window(spark: SparkSession, folder: str, n: int = WINDOW) -> DataFrame:
    return as_records(window_rows(read_snapshot_table(spark, folder), n), "offset")


def trend_transactions(spark: SparkSession, folder: str, n: int = WINDOW) -> DataFrame:
    return window_baskets(read_snapshot_table(spark, folder), n)


def mine_offsets(baskets: DataFrame, materialized: bool = False) -> DataFrame:
    return grouped_frequent_itemsets(baskets, "offset", MIN_SUPPORT, materialized=materialized)


def offset_itemsets(spark: SparkSession, folder: str, n: int = WINDOW) -> DataFrame:
    """Frequent itemsets at each offset, each against that offset's number of baskets."""
    baskets = storage.checkpoint(window_baskets(read_snapshot_table(spark, folder), n))
    return mine_offsets(baskets, materialized=True).select("offset", "itemset", "freq", "support")


def offset_cohort_sizes(spark: SparkSession, folder: str, n: int = WINDOW) -> DataFrame:
    """Drives and empty baskets at each offset 0..n, zero-filled."""
    counts = (window_baskets(read_snapshot_table(spark, folder), n).groupBy("offset")
              .agg(F.count("*").alias("drives"),
                   F.count_if(F.size("items") == 0).alias("empty_baskets")))
    offsets = spark.range(n + 1).select(F.col("id").cast("int").alias("offset"))
    return (offsets.join(counts, "offset", "left")
            .select("offset", F.coalesce("drives", F.lit(0)).alias("drives"),
                    F.coalesce("empty_baskets", F.lit(0)).alias("empty_baskets")))


def offset_attribute_means(spark: SparkSession, folder: str, n: int = WINDOW) -> DataFrame:
    """Per offset and mined column: non-null values, their mean, and how many are > 0."""
    rows = window_rows(read_snapshot_table(spark, folder), n)
    wide = rows.groupBy("offset").agg(*[
        a for c in MINED_COLUMNS for a in (
            F.count(c).alias(f"values_{c}"), F.avg(c).alias(f"mean_{c}"),
            F.count_if(F.col(c) > 0).alias(f"nonzero_{c}"))])
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"values_{c}").alias("values"),
                                 F.col(f"mean_{c}").alias("mean"),
                                 F.col(f"nonzero_{c}").alias("nonzero"))
                        for c in MINED_COLUMNS])
    measured = wide.select("offset", F.inline(entries))
    grid = spark.createDataFrame([(o, c) for o in range(n + 1) for c in MINED_COLUMNS],
                                 "offset int, column string")
    return (grid.join(measured, ["offset", "column"], "left")
            .select("offset", "column", F.coalesce("values", F.lit(0)).alias("values"),
                    "mean", F.coalesce("nonzero", F.lit(0)).alias("nonzero")))


def trend_matrix(mined: DataFrame, n: int = WINDOW) -> DataFrame:
    """Itemset by offset table of counts, 0 where the itemset is not frequent."""
    wide = mined.groupBy("itemset").pivot("offset", list(range(n + 1))).agg(F.sum("freq"))
    return wide.select("itemset", *[F.coalesce(F.col(str(o)), F.lit(0)).cast("long")
                                    .alias(f"offset_{o}") for o in range(n + 1)])


def mine_trend(df: DataFrame, out: str, bins: list[Bin] | None = None,
               n: int = WINDOW) -> DataFrame:
    """The trend of snapshot rows ``df``, also written as trend lines to the new folder ``out``."""
    baskets = storage.checkpoint(window_baskets(df, n, bins))
    trend = storage.checkpoint(trend_matrix(mine_offsets(baskets, materialized=True), n))
    writers.write_trend(trend, out, n)
    return trend


def itemset_trend(spark: SparkSession, folder: str, n: int = WINDOW) -> DataFrame:
    """Per itemset frequent at some offset, its count at each offset; writes trend lines."""
    return mine_trend(read_snapshot_table(spark, folder),
                      storage.new_run_dir(spark, "itemset_trend"), n=n)


def learned_bin_trend(spark: SparkSession, folder: str, n: int = WINDOW) -> DataFrame:
    """The trend with bins learned from the failure records, which are stored first."""
    learn_bins(spark, folder)
    return mine_trend(read_snapshot_table(spark, folder),
                      storage.new_run_dir(spark, "learned_bin_trend"),
                      stored_bins(spark, folder), n)


# What the jobs return, stated in SQL over the snapshot table (n = 30).
_WINDOW = Q.window_rows(WINDOW)
PRE_FAILURE_WINDOW_SQL = f'SELECT CAST("offset" AS INTEGER) AS "offset", {Q.RECORD} FROM ({_WINDOW})'
TREND_TRANSACTIONS_SQL = (f'SELECT serial_number, CAST("offset" AS INTEGER) AS "offset", date, '
                          f'{Q.ITEMS} AS items FROM ({_WINDOW})')
OFFSET_ITEMSETS_SQL = (
    'SELECT CAST(g AS INTEGER) AS "offset", itemset, freq, support FROM ('
    + Q.frequent_itemsets(f'SELECT "offset" AS g, {Q.ITEMS} AS items FROM ({_WINDOW})') + ")")
OFFSET_COHORT_SIZES_SQL = f"""
SELECT CAST(o.o AS INTEGER) AS "offset", count(w.serial_number) AS drives,
       count(w.serial_number) FILTER (WHERE len({Q.items_expr("w.")}) = 0) AS empty_baskets
FROM range(0, {WINDOW + 1}) o(o) LEFT JOIN ({_WINDOW}) w ON w."offset" = o.o
GROUP BY o.o
"""
OFFSET_ATTRIBUTE_MEANS_SQL = " UNION ALL ".join(
    f"""SELECT CAST(o.o AS INTEGER) AS "offset", '{c}' AS "column", count(w.{c}) AS "values",
        avg(w.{c}) AS mean, count(*) FILTER (WHERE w.{c} > 0) AS nonzero
        FROM range(0, {WINDOW + 1}) o(o) LEFT JOIN ({_WINDOW}) w ON w."offset" = o.o
        GROUP BY o.o""" for c in MINED_COLUMNS)
ITEMSET_TREND_SQL = (
    "SELECT itemset, " + ", ".join(
        f'sum(CASE WHEN "offset" = {o} THEN freq ELSE 0 END) AS offset_{o}'
        for o in range(WINDOW + 1))
    + f" FROM ({OFFSET_ITEMSETS_SQL}) GROUP BY itemset")
