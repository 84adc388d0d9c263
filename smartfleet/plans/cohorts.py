"""Cohort jobs: the failure rows and the latest-day rows every analysis starts from.

Each job takes a SparkSession and the folder holding the stored tables, and returns a
DataFrame; jobs with side effects also write under the session's shared output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet import storage
from smartfleet.functions.records import as_records
from smartfleet.operators import cohorts as C
from smartfleet.plans import sql_fragments as Q
from smartfleet.sources.tables import read_snapshot_table
from smartfleet.sources.writers import write_versioned


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the dataset's last day, whatever its failure flag."""
    return as_records(C.latest_snapshot(read_snapshot_table(spark, folder)))


def failure_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every failure row, repeats and second failures included."""
    return as_records(C.failure_records(read_snapshot_table(spark, folder)))


def healthy_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The healthy cohort: last-day rows not flagged as failed."""
    return as_records(C.healthy_latest(read_snapshot_table(spark, folder)))


def failure_rows_with_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rows that carry at least one reading from smart_1_raw on."""
    return as_records(C.failed_cohort(read_snapshot_table(spark, folder)))


def failed_drive_history(spark: SparkSession, folder: str) -> DataFrame:
    """All rows, on any day, of every drive that has a failure row."""
    return as_records(C.failed_drive_history(read_snapshot_table(spark, folder)))


def store_cohorts(spark: SparkSession, df: DataFrame, source: str,
                  reuse: bool = True) -> tuple[str, str]:
    """Store the failed cohort and the latest-day snapshot as versioned Parquet tables.

    The failed cohort is reused when a committed version (one with ``_SUCCESS``) exists
    and ``reuse`` is set; otherwise a new version is written. The latest-day snapshot
    gets a new version on every run, which becomes the current one. Returns the paths of
    the current versions.
    """
    failed_dir = storage.store_dir(spark, "failed_cohort", source)
    failed = storage.latest_version(spark, failed_dir) if reuse else None
    if failed is None:
        failed = write_versioned(as_records(C.failure_records(df)), failed_dir)
    latest = write_versioned(as_records(C.latest_snapshot(df)),
                             storage.store_dir(spark, "latest_snapshot", source))
    return failed, latest


def prepare_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Derive, store and return both cohorts, tagged 'failed' and 'latest'."""
    failed_path, latest_path = store_cohorts(spark, read_snapshot_table(spark, folder), folder)
    failed = spark.read.parquet(failed_path).select(F.lit("failed").alias("cohort"), "*")
    latest = spark.read.parquet(latest_path).select(F.lit("latest").alias("cohort"), "*")
    return failed.unionByName(latest)


# What the jobs return, stated in SQL over the snapshot table.
LATEST_SNAPSHOT_SQL = f"SELECT {Q.RECORD} FROM smart_daily WHERE date = {Q.LATEST_DAY}"
FAILURE_RECORDS_SQL = f"SELECT {Q.RECORD} FROM smart_daily WHERE failure = 1"
HEALTHY_LATEST_SQL = f"SELECT {Q.RECORD} FROM ({Q.HEALTHY_ROWS})"
FAILURE_ROWS_WITH_READINGS_SQL = f"SELECT {Q.RECORD} FROM ({Q.FAILED_ROWS})"
FAILED_DRIVE_HISTORY_SQL = (
    f"SELECT {Q.RECORD} FROM smart_daily WHERE serial_number IN "
    "(SELECT serial_number FROM smart_daily WHERE failure = 1)")
PREPARE_COHORTS_SQL = (
    f"SELECT 'failed' AS cohort, {Q.RECORD} FROM smart_daily WHERE failure = 1 "
    f"UNION ALL SELECT 'latest' AS cohort, {Q.RECORD} FROM smart_daily "
    f"WHERE date = {Q.LATEST_DAY}")
