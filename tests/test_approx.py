"""Approximate and sampled queries against their exact versions."""

import math

from pyspark.sql import functions as F

from smartfleet.plans import mining, stats, thresholds
from smartfleet.sources.tables import read_snapshot_table


def test_distinct_drives_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    est = {r.date: r.drives for r in stats.approx_distinct_drives_daily(spark, folder).collect()}
    exact = {r.date: r.d for r in read_snapshot_table(spark, folder).groupBy("date").agg(
        F.count_distinct("serial_number").alias("d")).collect()}
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_temperature_quantiles_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.date: r for r in stats.approx_daily_temperature_median(spark, folder).collect()}
    values = {}
    for r in read_snapshot_table(spark, folder).where("smart_194_raw IS NOT NULL").select(
            "date", "smart_194_raw").collect():
        values.setdefault(r.date, []).append(r.smart_194_raw)
    for d, vs in values.items():
        vs.sort()
        n = len(vs)
        for p, v in ((0.5, got[d].median), (0.95, got[d].p95)):
            ranks = [i for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(i - p * n) for i in ranks + [ranks[-1] + 1]) <= 0.01 * n + 1


def test_attribute_quantiles_are_values_of_the_multiset(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    values = {}
    for r in thresholds.attribute_values(spark, folder).collect():
        values.setdefault(r.attribute, []).append(r.value)
    for r in thresholds.approx_attribute_quantiles(spark, folder).collect():
        vs = sorted(values[r.attribute])
        n = len(vs)
        lo = vs.index(r.value)
        hi = n - vs[::-1].index(r.value)
        assert lo - 0.01 * n - 1 <= r.p * n <= hi + 0.01 * n + 1


def test_sampled_itemsets_within_error(spark, data_dir):
    baskets = spark.createDataFrame(
        [(["A", "B"] if i % 2 else ["A"] + (["C"] if i % 3 == 0 else []),) for i in range(120_000)],
        "items array<string>")
    sample = mining.sample_baskets(baskets)
    assert sample.count() >= max(math.ceil(0.1 * 120_000), 10_000)
    from smartfleet.operators.itemsets import frequent_itemsets
    exact = {r.itemset: r.support for r in frequent_itemsets(baskets, 0.3).collect()}
    approx = {r.itemset: r.support for r in frequent_itemsets(sample, 0.3).collect()}
    for k, s in exact.items():
        if s >= 0.33:
            assert k in approx and abs(approx[k] - s) <= 0.03
