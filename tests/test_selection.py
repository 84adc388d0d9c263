"""Rows of the wide snapshot table are picked by keys without shuffling the table."""

import re

import pytest
from compare import rows_of_spark
from rows import snapshot_rows

from smartfleet import storage
from smartfleet.operators import selection
from smartfleet.plans import drives, ingest, refresh, trend, cohorts
from smartfleet.sources import snapshot_store, writers

JOBS = [
    ingest.refresh_fleet_report,
    refresh.refresh_itemsets,
    drives.distinct_snapshots,
    ingest.merge_snapshot_batch,
    drives.snapshot_duplicates,
    drives.drive_failure_lead_time,
    drives.drive_latest_record,
    trend.learned_bin_trend,
    trend.itemset_trend,
    trend.offset_itemsets,
    trend.pre_failure_window,
    trend.trend_transactions,
    trend.offset_attribute_means,
    trend.offset_cohort_sizes,
    cohorts.failed_drive_history,
    drives.post_failure_records,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_keys_go_to_the_table_where_spark_would_shuffle_it(spark, data_dir, tmp_path, monkeypatch, job):
    plans = []

    def plan_of(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())

    def watch(module, name, place):
        real = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *a, **k: (plan_of(a[place]), real(*a, **k))[1])

    watch(storage, "checkpoint", 0)
    watch(snapshot_store, "write_days", 2)
    watch(writers, "write_versioned", 0)
    spark.conf.set(storage.OUTPUT_DIR_CONF, str(tmp_path))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan_of(job(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset(storage.OUTPUT_DIR_CONF)
    assert any(re.search(r"BroadcastHashJoin \[(serial_number|xxhash64)", p) for p in plans)


@pytest.mark.parametrize("most", [selection.MOST_KEYS, 0])
def test_distinct_rows_keep_every_version_once(spark, monkeypatch, most):
    monkeypatch.setattr(selection, "MOST_KEYS", most)
    a, b = {"serial_number": "A", "date": 1}, {"serial_number": "B", "date": 1}
    df = snapshot_rows(spark, [a, a, {**a, "smart_1_raw": 5}, {**a, "smart_3_raw": 5}, b,
                               {**b, "date": 2}, {"date": 1}, {"date": 1}, {"serial_number": "A"}])
    assert rows_of_spark(selection.distinct_rows(df)) == rows_of_spark(df.distinct())
    assert selection.distinct_rows(df).count() == 7
