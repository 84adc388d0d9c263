"""Physical plans: no Python in any job, no shuffle in the itemizer, one scan per report."""

import os

import pytest

from smartfleet.plans import cohorts, drives, mining, stats, trend
from smartfleet.sources.tables import read_snapshot_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("job", [
    cohorts.latest_snapshot, cohorts.failed_drive_history, mining.itemize_records,
    mining.daily_item_counts, drives.drive_record_offsets, drives.drive_latest_record,
    drives.snapshot_duplicates, trend.pre_failure_window, stats.column_fill_by_model,
    stats.model_fleet_daily, stats.daily_fleet_stats,
])
def test_no_python_evaluation(spark, folder, job):
    plan = plan_of(job(spark, folder))
    for op in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
               "MapInPandas"):
        assert op not in plan


def test_itemizer_needs_no_shuffle(spark, folder):
    assert "Exchange" not in plan_of(mining.itemize_records(spark, folder))


def test_reports_scan_once(spark, folder):
    df = read_snapshot_table(spark, folder)
    from smartfleet.operators import stats as S
    for report in (S.column_profile(df), S.daily_fleet_stats(df)):
        assert plan_of(report).count("FileScan") == 1


def test_failure_filter_reaches_the_scan(spark, folder):
    plan = plan_of(mining.failed_transactions(spark, folder))
    assert "PushedFilters: [IsNotNull(failure), EqualTo(failure,1)]" in plan


def test_latest_day_is_a_literal_filter(spark, folder):
    plan = plan_of(cohorts.latest_snapshot(spark, folder))
    assert "EqualTo(date," in plan


def test_window_limits_before_shuffle(spark, folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(trend.pre_failure_window(spark, folder))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_column_pruning_for_narrow_reports(spark, folder):
    plan = plan_of(stats.daily_failures_by_model(spark, folder))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "smart_1_raw" not in scan and "ReadSchema: struct<date:date,model:string,failure:int>" in scan


def test_drive_reports_read_few_columns_once(spark, folder):
    summary = plan_of(drives.drive_summary(spark, folder))
    assert "Expand" not in summary and "smart_1_raw" not in summary
    offsets = plan_of(drives.drive_record_offsets(spark, folder))
    assert offsets.count("FileScan") == 1 and "smart_1_raw" not in offsets
    assert plan_of(drives.counter_regressions(spark, folder)).count("FileScan") == 1
