"""Itemset jobs: which combinations of binned readings are frequent in each cohort.

Baskets come from the itemizer (``smartfleet.functions.items``), one per row. The failed
cohort is the failure rows that carry readings; the healthy cohort is the last day's
rows with ``failure = 0``, rows without readings included (as empty baskets).
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet import storage
from smartfleet.functions.items import bins_from_table, items, parse_basket_line
from smartfleet.layout import Bin
from smartfleet.operators import cohorts as C
from smartfleet.operators.itemsets import frequent_itemsets, grouped_frequent_itemsets
from smartfleet.operators.containment import containment_counts
from smartfleet.plans import sql_fragments as Q
from smartfleet.sources.tables import read_basket_lines, read_snapshot_table
from smartfleet.sources import writers

MIN_SUPPORT = 0.4


def itemize(df: DataFrame, bins: list[Bin] | None = None, *keep: str) -> DataFrame:
    return df.select(*keep, items(bins))


def failed_baskets(df: DataFrame, bins: list[Bin] | None = None) -> DataFrame:
    return itemize(C.failed_cohort(df), bins, "serial_number", "date", "model")


def healthy_baskets(df: DataFrame, bins: list[Bin] | None = None) -> DataFrame:
    return itemize(C.healthy_latest(df), bins, "serial_number", "date", "model")


def failed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One basket of labels per failure row with readings."""
    return failed_baskets(read_snapshot_table(spark, folder)).select(
        "serial_number", "date", "items")


def healthy_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One basket of labels per healthy last-day row."""
    return healthy_baskets(read_snapshot_table(spark, folder)).select(
        "serial_number", "date", "items")


def itemize_records(spark: SparkSession, folder: str) -> DataFrame:
    """One basket of labels per snapshot row of the whole dataset."""
    return itemize(read_snapshot_table(spark, folder), None,
                   "serial_number", "date", "failure")


def failed_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Itemsets in at least 40% of the failed cohort's baskets."""
    return frequent_itemsets(failed_baskets(read_snapshot_table(spark, folder)), MIN_SUPPORT)


def healthy_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Itemsets in at least 40% of the healthy cohort's baskets."""
    return frequent_itemsets(healthy_baskets(read_snapshot_table(spark, folder)), MIN_SUPPORT)


def _cohort_file_name(col: str = "file_name"):
    return F.regexp_replace(F.regexp_replace(F.col(col), r"^forFrequentPatternMining", ""),
                            r"\.txt$", "")


def stored_basket_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine stored transaction files per cohort file; writes 'A B, support' lines."""
    baskets = read_basket_lines(spark, folder).select(
        _cohort_file_name().alias("cohort"), parse_basket_line("line").alias("items"))
    mined = storage.checkpoint(grouped_frequent_itemsets(baskets, "cohort", MIN_SUPPORT))
    out = storage.new_run_dir(spark, "stored_basket_itemsets")
    (mined.select("cohort", F.concat_ws(", ", "itemset", F.col("support").cast("string"))
                  .alias("value"))
     .write.mode("errorifexists").partitionBy("cohort").text(out))
    return mined.select("cohort", "itemset", "freq", "support")


def failed_itemsets_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Mine the failed cohort separately per drive model, each against its own size."""
    mined = grouped_frequent_itemsets(failed_baskets(read_snapshot_table(spark, folder)),
                                      "model", MIN_SUPPORT)
    return mined.select("model", "itemset", "freq", "support", "baskets")


def mine_cohorts(spark: SparkSession, df: DataFrame, bins: list[Bin] | None,
                 out: str) -> DataFrame:
    """Mine both cohorts with ``bins``; writes baskets and itemsets of each under ``out``.

    The two cohorts are independent, so their jobs are submitted side by side.
    """
    def mine(item):
        name, baskets = item
        baskets = storage.checkpoint(baskets.select("items"))
        writers.write_transactions(baskets, f"{out}/forFrequentPatternMining{name}.txt")
        mined = storage.checkpoint(frequent_itemsets(baskets, MIN_SUPPORT, materialized=True))
        writers.write_itemsets(mined, f"{out}/resultFrequentPatternMining{name}.csv")
        return mined.select(F.lit(name).alias("cohort"), "itemset", "freq", "support")

    cohorts = [("FAILED", failed_baskets(df, bins)), ("HEALTHY", healthy_baskets(df, bins))]
    with ThreadPoolExecutor(max_workers=2) as pool:
        failed, healthy = pool.map(mine, cohorts)
    return failed.unionByName(healthy)


def cohort_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent itemsets of the failed and the healthy cohort, each against its own size."""
    out = storage.new_run_dir(spark, "cohort_itemsets")
    return mine_cohorts(spark, read_snapshot_table(spark, folder), None, out)


def item_rates_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """How often each label occurs in each cohort, with no support threshold."""
    df = read_snapshot_table(spark, folder)
    tagged = (failed_baskets(df).select(F.lit("failed").alias("cohort"), "items")
              .unionByName(healthy_baskets(df).select(F.lit("healthy").alias("cohort"), "items")))
    sizes = tagged.groupBy("cohort").count().collect()
    n = {r["cohort"]: r["count"] for r in sizes}
    counts = (tagged.select("cohort", F.explode("items").alias("item"))
              .groupBy("item")
              .agg(F.count_if(F.col("cohort") == "failed").alias("failed_freq"),
                   F.count_if(F.col("cohort") == "healthy").alias("healthy_freq")))

    def share(col: str, total: int | None):
        if not total:
            return F.lit(None).cast("double")
        return F.col(col) / F.lit(float(total))

    return counts.select(
        "item", "failed_freq", "healthy_freq",
        share("failed_freq", n.get("failed")).alias("failed_share"),
        share("healthy_freq", n.get("healthy")).alias("healthy_share"))


def itemset_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Failed-cohort itemsets ranked by failed support over healthy support."""
    df = read_snapshot_table(spark, folder)
    failed = storage.checkpoint(frequent_itemsets(failed_baskets(df), MIN_SUPPORT))
    healthy = healthy_baskets(df).select("items")
    counted = containment_counts(healthy, failed.select("itemset"))
    n_healthy = healthy.count()
    healthy_support = (F.coalesce(F.col("contained"), F.lit(0)) / F.lit(float(n_healthy))
                       if n_healthy else F.lit(0.0))
    return (failed.join(counted, "itemset", "left")
            .select("itemset", F.col("support").alias("failed_support"),
                    healthy_support.alias("healthy_support"))
            .withColumn("ratio", F.when(F.col("healthy_support") > 0,
                                        F.col("failed_support") / F.col("healthy_support")))
            .orderBy(F.col("ratio").desc_nulls_first(), "itemset"))


def daily_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and label: baskets carrying it, the day's rows, and their ratio."""
    baskets = itemize(read_snapshot_table(spark, folder), None, "date")
    day_rows = baskets.groupBy("date").agg(F.count("*").alias("day_rows"))
    counts = (baskets.select("date", F.explode("items").alias("item"))
              .groupBy("date", "item").agg(F.count("*").alias("baskets")))
    return (counts.join(day_rows, "date")
            .select("date", "item", "baskets", "day_rows",
                    (F.col("baskets") / F.col("day_rows")).alias("share")))


SAMPLE_FRACTION = 0.1
SAMPLE_MIN = 10_000


def sample_baskets(baskets: DataFrame, fraction: float = SAMPLE_FRACTION,
                   minimum: int = SAMPLE_MIN, seed: int = 17) -> DataFrame:
    """A uniform random sample of at least ``fraction`` of the baskets and at least
    ``minimum`` of them (all of them when there are fewer).

    A Bernoulli sample is drawn with some headroom; in the rare case it falls short it is
    drawn again with a larger fraction, so no basket is favoured and no limit is applied.
    """
    n = baskets.count()
    target = max(math.ceil(fraction * n), minimum)
    if target >= n:
        return storage.checkpoint(baskets)
    p = min(1.0, (target + 6 * math.sqrt(target)) / n)
    while True:
        sample = storage.checkpoint(baskets.sample(withReplacement=False, fraction=p, seed=seed))
        if p >= 1.0 or sample.count() >= target:
            return sample
        p, seed = min(1.0, p * 1.1), seed + 1


def sampled_healthy_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Healthy-cohort itemsets mined from a random sample of its baskets."""
    baskets = healthy_baskets(read_snapshot_table(spark, folder)).select("items")
    return frequent_itemsets(sample_baskets(baskets), MIN_SUPPORT,
                             materialized=True).select("itemset", "support")


def stored_bins(spark: SparkSession, folder: str) -> list[Bin]:
    """The newest committed bin table learned for ``folder`` (no bins if none is stored)."""
    path = storage.latest_version(spark, storage.store_dir(spark, "bins", folder))
    return [] if path is None else bins_from_table(spark.read.parquet(path))


def learned_bin_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Learn and store bins from failure rows, then mine both cohorts with the stored bins."""
    from smartfleet.plans.thresholds import learn_bins
    learn_bins(spark, folder)
    bins = stored_bins(spark, folder)
    out = storage.new_run_dir(spark, "learned_bin_itemsets")
    return mine_cohorts(spark, read_snapshot_table(spark, folder), bins, out)



# What the jobs return, stated in SQL over the stored tables.
_FAILED_BASKETS = f"SELECT {Q.ITEMS} AS items FROM ({Q.FAILED_ROWS})"
_HEALTHY_BASKETS = f"SELECT {Q.ITEMS} AS items FROM ({Q.HEALTHY_ROWS})"
FAILED_TRANSACTIONS_SQL = f"SELECT serial_number, date, {Q.ITEMS} AS items FROM ({Q.FAILED_ROWS})"
HEALTHY_TRANSACTIONS_SQL = (
    f"SELECT serial_number, date, {Q.ITEMS} AS items FROM ({Q.HEALTHY_ROWS})")
ITEMIZE_RECORDS_SQL = f"SELECT serial_number, date, failure, {Q.ITEMS} AS items FROM smart_daily"
FAILED_ITEMSETS_SQL = ("SELECT itemset, size, freq, support FROM ("
                       + Q.frequent_itemsets(f"SELECT 0 AS g, items FROM ({_FAILED_BASKETS})")
                       + ")")
HEALTHY_ITEMSETS_SQL = ("SELECT itemset, size, freq, support FROM ("
                        + Q.frequent_itemsets(f"SELECT 0 AS g, items FROM ({_HEALTHY_BASKETS})")
                        + ")")
COHORT_ITEMSETS_SQL = (
    "SELECT g AS cohort, itemset, freq, support FROM ("
    + Q.frequent_itemsets(f"SELECT 'FAILED' AS g, items FROM ({_FAILED_BASKETS}) UNION ALL "
                          f"SELECT 'HEALTHY' AS g, items FROM ({_HEALTHY_BASKETS})") + ")")
STORED_BASKET_ITEMSETS_SQL = (
    "SELECT g AS cohort, itemset, freq, support FROM ("
    + Q.frequent_itemsets(
        "SELECT regexp_replace(regexp_replace(file_name, '^forFrequentPatternMining', ''), "
        "'[.]txt$', '') AS g, list_filter(string_split(line, ' '), lambda x: x <> '') AS items "
        "FROM basket_lines") + ")")
FAILED_ITEMSETS_BY_MODEL_SQL = (
    "SELECT g AS model, itemset, freq, support, baskets FROM ("
    + Q.frequent_itemsets(f"SELECT model AS g, {Q.ITEMS} AS items FROM ({Q.FAILED_ROWS})") + ")")
ITEM_RATES_BY_COHORT_SQL = f"""
WITH f AS ({_FAILED_BASKETS}), h AS ({_HEALTHY_BASKETS}),
nf AS (SELECT count(*) AS n FROM f), nh AS (SELECT count(*) AS n FROM h),
fc AS (SELECT item, count(*) AS c FROM (SELECT unnest(items) AS item FROM f) GROUP BY item),
hc AS (SELECT item, count(*) AS c FROM (SELECT unnest(items) AS item FROM h) GROUP BY item)
SELECT item, coalesce(fc.c, 0) AS failed_freq, coalesce(hc.c, 0) AS healthy_freq,
       CASE WHEN nf.n > 0 THEN coalesce(fc.c, 0) / nf.n END AS failed_share,
       CASE WHEN nh.n > 0 THEN coalesce(hc.c, 0) / nh.n END AS healthy_share
FROM fc FULL OUTER JOIN hc USING (item), nf, nh
"""
ITEMSET_LIFT_SQL = f"""
WITH f AS ({FAILED_ITEMSETS_SQL}), h AS ({_HEALTHY_BASKETS}),
nh AS (SELECT count(*) AS n FROM h),
c AS (SELECT f.itemset, count(*) AS c FROM f JOIN h
      ON list_has_all(h.items, string_split(f.itemset, ' ')) GROUP BY f.itemset)
SELECT f.itemset, f.support AS failed_support,
       CASE WHEN nh.n > 0 THEN coalesce(c.c, 0) / nh.n ELSE 0 END AS healthy_support,
       CASE WHEN coalesce(c.c, 0) > 0 THEN f.support / (c.c / nh.n) END AS ratio
FROM f LEFT JOIN c USING (itemset), nh
"""
DAILY_ITEM_COUNTS_SQL = f"""
WITH b AS (SELECT date, {Q.ITEMS} AS items FROM smart_daily),
d AS (SELECT date, count(*) AS day_rows FROM b GROUP BY date)
SELECT date, item, count(*) AS baskets, any_value(day_rows) AS day_rows,
       count(*) / any_value(day_rows) AS share
FROM (SELECT date, unnest(items) AS item FROM b) JOIN d USING (date)
GROUP BY date, item
"""
