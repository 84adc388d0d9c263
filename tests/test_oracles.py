"""Every job against the SQL that states what it returns, on two data sets.

``sf0.01`` is a regular slice; ``odd`` holds nulls, repeated rows and repeated keys.
"""

import os

import pytest

from smartfleet.plans import (
    cohorts, csv_analysis, drives, ingest, mining, risk, stats, thresholds, trend)
from smartfleet.streaming import jobs as streaming

from compare import assert_same, duck

CASES = [
    ("latest_snapshot", cohorts.latest_snapshot, cohorts.LATEST_SNAPSHOT_SQL),
    ("failure_records", cohorts.failure_records, cohorts.FAILURE_RECORDS_SQL),
    ("healthy_latest", cohorts.healthy_latest, cohorts.HEALTHY_LATEST_SQL),
    ("failure_rows_with_readings", cohorts.failure_rows_with_readings,
     cohorts.FAILURE_ROWS_WITH_READINGS_SQL),
    ("failed_drive_history", cohorts.failed_drive_history, cohorts.FAILED_DRIVE_HISTORY_SQL),
    ("prepare_cohorts", cohorts.prepare_cohorts, cohorts.PREPARE_COHORTS_SQL),
    ("failed_transactions", mining.failed_transactions, mining.FAILED_TRANSACTIONS_SQL),
    ("healthy_transactions", mining.healthy_transactions, mining.HEALTHY_TRANSACTIONS_SQL),
    ("itemize_records", mining.itemize_records, mining.ITEMIZE_RECORDS_SQL),
    ("failed_itemsets", mining.failed_itemsets, mining.FAILED_ITEMSETS_SQL),
    ("healthy_itemsets", mining.healthy_itemsets, mining.HEALTHY_ITEMSETS_SQL),
    ("stored_basket_itemsets", mining.stored_basket_itemsets, mining.STORED_BASKET_ITEMSETS_SQL),
    ("failed_itemsets_by_model", mining.failed_itemsets_by_model,
     mining.FAILED_ITEMSETS_BY_MODEL_SQL),
    ("cohort_itemsets", mining.cohort_itemsets, mining.COHORT_ITEMSETS_SQL),
    ("item_rates_by_cohort", mining.item_rates_by_cohort, mining.ITEM_RATES_BY_COHORT_SQL),
    ("itemset_lift", mining.itemset_lift, mining.ITEMSET_LIFT_SQL),
    ("daily_item_counts", mining.daily_item_counts, mining.DAILY_ITEM_COUNTS_SQL),
    ("drive_record_offsets", drives.drive_record_offsets, drives.DRIVE_RECORD_OFFSETS_SQL),
    ("drive_summary", drives.drive_summary, drives.DRIVE_SUMMARY_SQL),
    ("drive_latest_record", drives.drive_latest_record, drives.DRIVE_LATEST_RECORD_SQL),
    ("post_failure_records", drives.post_failure_records, drives.POST_FAILURE_RECORDS_SQL),
    ("drive_missing_days", drives.drive_missing_days, drives.DRIVE_MISSING_DAYS_SQL),
    ("counter_regressions", drives.counter_regressions, drives.COUNTER_REGRESSIONS_SQL),
    ("drive_failure_lead_time", drives.drive_failure_lead_time,
     drives.DRIVE_FAILURE_LEAD_TIME_SQL),
    ("snapshot_duplicates", drives.snapshot_duplicates, drives.SNAPSHOT_DUPLICATES_SQL),
    ("distinct_snapshots", drives.distinct_snapshots, drives.DISTINCT_SNAPSHOTS_SQL),
    ("pre_failure_window", trend.pre_failure_window, trend.PRE_FAILURE_WINDOW_SQL),
    ("trend_transactions", trend.trend_transactions, trend.TREND_TRANSACTIONS_SQL),
    ("offset_itemsets", trend.offset_itemsets, trend.OFFSET_ITEMSETS_SQL),
    ("offset_cohort_sizes", trend.offset_cohort_sizes, trend.OFFSET_COHORT_SIZES_SQL),
    ("offset_attribute_means", trend.offset_attribute_means, trend.OFFSET_ATTRIBUTE_MEANS_SQL),
    ("itemset_trend", trend.itemset_trend, trend.ITEMSET_TREND_SQL),
    ("column_profile", stats.column_profile, stats.COLUMN_PROFILE_SQL),
    ("daily_fleet_stats", stats.daily_fleet_stats, stats.DAILY_FLEET_STATS_SQL),
    ("failure_report", stats.failure_report, stats.FAILURE_REPORT_SQL),
    ("column_positive_counts", stats.column_positive_counts, stats.COLUMN_POSITIVE_COUNTS_SQL),
    ("column_fill_by_model", stats.column_fill_by_model, stats.COLUMN_FILL_BY_MODEL_SQL),
    ("daily_failures_by_model", stats.daily_failures_by_model, stats.DAILY_FAILURES_BY_MODEL_SQL),
    ("model_fleet_daily", stats.model_fleet_daily, stats.MODEL_FLEET_DAILY_SQL),
    ("model_failure_rates", stats.model_failure_rates, stats.MODEL_FAILURE_RATES_SQL),
    ("attribute_values", thresholds.attribute_values, thresholds.ATTRIBUTE_VALUES_SQL),
    ("attribute_histogram", thresholds.attribute_histogram, thresholds.ATTRIBUTE_HISTOGRAM_SQL),
    ("ingest_snapshot_csv", ingest.ingest_snapshot_csv, ingest.INGEST_SNAPSHOT_CSV_SQL),
    ("merge_snapshot_batch", ingest.merge_snapshot_batch, ingest.MERGE_SNAPSHOT_BATCH_SQL),
    ("csv_quarantine", ingest.csv_quarantine, ingest.CSV_QUARANTINE_SQL),
    ("csv_file_summary", ingest.csv_file_summary, ingest.CSV_FILE_SUMMARY_SQL),
    ("refresh_fleet_report", ingest.refresh_fleet_report, ingest.REFRESH_FLEET_REPORT_SQL),
    ("analyze_csv_folder", csv_analysis.analyze_csv_folder, csv_analysis.ANALYZE_CSV_FOLDER_SQL),
    ("attribute_separation", risk.attribute_separation, risk.ATTRIBUTE_SEPARATION_SQL),
    ("survival_by_age", risk.survival_by_age, risk.SURVIVAL_BY_AGE_SQL),
    ("failure_trend_with_controls", risk.failure_trend_with_controls,
     risk.FAILURE_TREND_WITH_CONTROLS_SQL),
    ("stream_daily_failures", streaming.stream_daily_failures, stats.FAILURE_REPORT_SQL),
    ("stream_fleet_stats", streaming.stream_fleet_stats, stats.DAILY_FLEET_STATS_SQL),
    ("stream_failure_cohort", streaming.stream_failure_cohort, cohorts.FAILURE_RECORDS_SQL),
    ("stream_latest_per_drive", streaming.stream_latest_per_drive,
     drives.DRIVE_LATEST_RECORD_SQL),
    ("stream_csv_ingest", streaming.stream_csv_ingest, ingest.INGEST_SNAPSHOT_CSV_SQL),
    ("stream_column_profile", streaming.stream_column_profile, stats.COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, dataset, name, job, sql):
    folder = os.path.join(data_dir, dataset)
    assert_same(job(spark, folder), duck(folder), sql)
