"""Keeping the stored itemsets of both cohorts current as daily files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet import storage
from smartfleet.operators import ingest as I
from smartfleet.operators.containment import containment_counts
from smartfleet.operators.itemsets import frequent_itemsets
from smartfleet.plans import ingest
from smartfleet.plans import sql_fragments as Q
from smartfleet.plans.mining import MIN_SUPPORT, failed_baskets, healthy_baskets
from smartfleet.sources import snapshot_store
from smartfleet.sources.tables import read_snapshot_table
from smartfleet.sources.writers import write_versioned

COHORTS = {"FAILED": failed_baskets, "HEALTHY": healthy_baskets}


def _counted(baskets: DataFrame, mined: DataFrame, listed: DataFrame, when: str) -> DataFrame:
    """``listed`` itemsets with their frequency and support among ``baskets``.

    Mining gives the frequent ones; the others are counted only if there are any.
    """
    n = baskets.count()
    known = listed.join(mined.select("itemset", "freq"), "itemset", "left")
    if not known.where("freq IS NULL").isEmpty():
        counts = containment_counts(baskets, listed)
        known = known.join(counts, "itemset", "left").withColumn(
            "freq", F.coalesce("freq", "contained", F.lit(0)))
    return known.select("itemset", F.col("freq").cast("long").alias(f"freq_{when}"),
                        (F.col("freq") / F.lit(float(n)) if n else F.lit(None).cast("double"))
                        .alias(f"support_{when}"))


def itemset_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Itemsets frequent among the baskets before or after, with both counts and the change.

    Both tables hold one basket a row in ``items``. ``change`` is ``new``, ``gone`` or ``kept``.
    """
    baskets = {"before": storage.checkpoint(before.select("items")),
               "after": storage.checkpoint(after.select("items"))}
    mined = {when: storage.checkpoint(frequent_itemsets(rows, MIN_SUPPORT, materialized=True))
             for when, rows in baskets.items()}
    listed = storage.checkpoint(mined["before"].select("itemset", F.lit(1).alias("b")).join(
        mined["after"].select("itemset", F.lit(1).alias("a")), "itemset", "full"))
    counted = [_counted(baskets[when], mined[when], listed.select("itemset"), when)
               for when in baskets]
    change = F.when(F.col("b").isNull(), "new").when(F.col("a").isNull(), "gone").otherwise("kept")
    return (listed.join(counted[0], "itemset").join(counted[1], "itemset")
            .select("itemset", "freq_before", "freq_after", "support_before", "support_after",
                    change.alias("change")))


def refresh_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the incoming files and bring both cohorts' stored itemsets up to date.

    ``before`` is the delivered snapshot table, ``after`` the merged one. The itemsets frequent
    after the merge are stored beside the merged table as a new version.
    """
    delivered = read_snapshot_table(spark, folder)
    table = ingest.merge_records(spark, folder, I.kept_records(ingest.classified_lines(spark, folder)))
    merged = snapshot_store.read_current(spark, table)
    failed, healthy = (itemset_changes(baskets(delivered), baskets(merged))
                       .select(F.lit(name).alias("cohort"), "*") for name, baskets in COHORTS.items())
    changes = storage.checkpoint(failed.unionByName(healthy))
    write_versioned(changes.where("change != 'gone'").select(
        "cohort", "itemset", F.col("freq_after").alias("freq"), F.col("support_after").alias("support")),
        f"{ingest.merged_home(spark, folder)}/itemsets")
    return changes


# What the job returns, stated in SQL over the snapshot table and the incoming lines.
_COHORT_BASKETS = f"""
SELECT 'FAILED' AS cohort, '{{when}}' AS w, {Q.ITEMS} AS items
FROM {{table}} WHERE failure = 1 AND {Q.HAS_READINGS}
UNION ALL SELECT 'HEALTHY', '{{when}}', {Q.ITEMS}
FROM {{table}} WHERE failure = 0 AND date = (SELECT max(date) FROM {{table}})"""
REFRESH_ITEMSETS_SQL = f"""
WITH merged AS MATERIALIZED ({ingest.MERGED_ROWS_SQL}),
b AS MATERIALIZED ({_COHORT_BASKETS.format(when="before", table="smart_daily")}
      UNION ALL {_COHORT_BASKETS.format(when="after", table="merged")}),
f AS MATERIALIZED (SELECT split_part(g, ' ', 1) AS cohort, split_part(g, ' ', 2) AS w, itemset FROM (
        {Q.frequent_itemsets("SELECT cohort || ' ' || w AS g, items FROM b")})),
u AS (SELECT cohort, itemset, bool_or(w = 'before') AS was, bool_or(w = 'after') AS is_now
      FROM f GROUP BY ALL),
n AS (SELECT cohort, count(*) FILTER (WHERE w = 'before') AS nb,
             count(*) FILTER (WHERE w = 'after') AS na FROM b GROUP BY ALL),
c AS (SELECT u.cohort, u.itemset, count(*) FILTER (WHERE b.w = 'before') AS fb,
             count(*) FILTER (WHERE b.w = 'after') AS fa
      FROM u JOIN b ON b.cohort = u.cohort AND list_has_all(b.items, string_split(u.itemset, ' '))
      GROUP BY ALL)
SELECT u.cohort, u.itemset, fb AS freq_before, fa AS freq_after, fb / nullif(nb, 0) AS support_before,
       fa / nullif(na, 0) AS support_after,
       CASE WHEN was AND is_now THEN 'kept' WHEN was THEN 'gone' ELSE 'new' END AS change
FROM u JOIN c USING (cohort, itemset) JOIN n USING (cohort)
"""
