"""Laws the jobs obey: order and partitioning do not matter, counts add up."""

import os

import pytest
from pyspark.sql import functions as F

from smartfleet.operators import cohorts as C
from smartfleet.operators import history as H
from smartfleet.operators import stats as S
from smartfleet.operators.itemsets import frequent_itemsets
from smartfleet.plans.mining import failed_baskets, healthy_baskets
from smartfleet.plans.trend import mine_offsets, trend_matrix, window_baskets
from smartfleet.sources.tables import read_snapshot_table

from compare import rows_of_spark


@pytest.fixture(scope="module")
def daily(spark, data_dir):
    return read_snapshot_table(spark, os.path.join(data_dir, "odd")).cache()


def _layouts(df):
    """The same rows in one partition, and shuffled over seven."""
    return df.coalesce(1), df.repartition(7, F.rand(3))


@pytest.mark.parametrize("op", [
    lambda d: frequent_itemsets(failed_baskets(d), 0.4),
    lambda d: frequent_itemsets(healthy_baskets(d), 0.4),
    S.daily_fleet_stats, S.column_profile, H.latest_record,
    lambda d: H.record_offsets(d).select("serial_number", "offset", "date", "failure"),
    H.duplicate_keys, H.missing_days,
], ids=["failed", "healthy", "fleet", "profile", "latest", "offsets", "dups", "gaps"])
def test_results_ignore_order_and_partitioning(daily, op):
    one, many = _layouts(daily)
    assert rows_of_spark(op(one)) == rows_of_spark(op(many))


def test_daily_failures_add_up_to_the_failure_rows(daily):
    total = S.daily_failures(daily).agg(F.sum("failures")).first()[0]
    assert total == C.failure_records(daily).count()


def test_offsets_have_no_gaps(daily):
    per = (H.record_offsets(daily).groupBy("serial_number")
           .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                F.count("*").alias("n"), F.first("records").alias("records")))
    bad = per.where((F.col("lo") != 0) | (F.col("hi") != F.col("records") - 1)
                    | (F.col("n") != F.col("records")))
    assert bad.count() == 0


def test_pivoted_offset_itemsets_are_the_trend(daily):
    mined = mine_offsets(window_baskets(daily, 30))
    trend = {r.itemset: tuple(r[f"offset_{o}"] for o in range(31))
             for r in trend_matrix(mined, 30).collect()}
    cells = {}
    for r in mined.collect():
        cells.setdefault(r.itemset, [0] * 31)[r.offset] = r.freq
    assert trend == {k: tuple(v) for k, v in cells.items()}


def test_window_drives_never_increase_with_offset(daily):
    sizes = [r["count"] for r in window_baskets(daily, 30).groupBy("offset").count()
             .orderBy("offset").collect()]
    assert sizes == sorted(sizes, reverse=True)
