"""All analyses straight from incoming CSV files, without a loaded snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet import storage
from smartfleet.functions.records import as_records
from smartfleet.operators import cohorts as C
from smartfleet.operators import ingest as I
from smartfleet.operators import stats as S
from smartfleet.plans.ingest import CLASSIFIED_LINES_SQL
from smartfleet.plans.mining import COHORT_ITEMSETS_SQL, mine_cohorts
from smartfleet.plans.thresholds import learn_bins_table
from smartfleet.plans.trend import mine_trend
from smartfleet.sources import writers
from smartfleet.sources.tables import in_layout, read_csv_files, read_csv_lines


def analyze_lines(lines: DataFrame, out: str) -> DataFrame:
    """Run every analysis on CSV lines; returns both cohorts' frequent itemsets.

    Under the new folder ``out`` it writes the files whose header does not match, the typed
    rows, both cohorts, the learned bins, the itemset trend, failures per day, the daily
    fleet statistics, the column profile, and each cohort's baskets and itemsets.
    """
    spark = lines.sparkSession
    classified = storage.checkpoint(I.classify(lines))
    writers.write_report(
        I.file_summary(classified).where(~F.col("header_ok"))
        .select("file_name", "file_modified", "lines"), f"{out}/bad_header_files", "file_name")
    rows = in_layout(spark.read.parquet(
        writers.write_parquet(in_layout(I.kept_rows(classified)), f"{out}/rows")))
    writers.write_parquet(as_records(C.failure_records(rows)), f"{out}/failed_cohort")
    writers.write_parquet(as_records(C.latest_snapshot(rows)), f"{out}/latest_snapshot")
    writers.write_parquet(learn_bins_table(rows), f"{out}/bins")
    mine_trend(rows, f"{out}/itemset_trend")
    writers.write_daily_failures(S.daily_failures(rows), f"{out}/daily_failures")
    writers.write_report(S.daily_fleet_stats(rows), f"{out}/daily_fleet_stats", "date")
    writers.write_column_profile(S.column_profile(rows), f"{out}/column_profile")
    return mine_cohorts(spark, rows, None, out)


def analyze_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Every analysis over a folder of daily CSV files."""
    return analyze_lines(read_csv_files(spark, path), storage.new_run_dir(spark, "csv_analysis"))


def analyze_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every analysis over the incoming files that ``folder`` stores line by line."""
    return analyze_lines(read_csv_lines(spark, folder), storage.new_run_dir(spark, "csv_analysis"))


# What the job returns, stated in SQL: the cohorts' itemsets with the files' rows as the table.
ANALYZE_CSV_FOLDER_SQL = f"""
WITH smart_daily AS MATERIALIZED (SELECT * FROM ({CLASSIFIED_LINES_SQL}) WHERE status = 'kept')
{COHORT_ITEMSETS_SQL}
"""
