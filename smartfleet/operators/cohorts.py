"""The two cohorts every analysis starts from, and the filters that shape them.

* failed cohort: every row flagged ``failure = 1``, on any day, repeats included;
* latest snapshot: every row of the dataset's last day (not each drive's last row);
* healthy cohort: the latest snapshot's rows with ``failure = 0``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smartfleet.functions.records import has_readings
from smartfleet.operators.selection import few
from smartfleet.storage import checkpoint


def latest_date(df: DataFrame) -> dt.date | None:
    """The largest ``date`` in ``df`` (one value to the driver)."""
    return df.agg(F.max("date").alias("d")).first()["d"]


def latest_snapshot(df: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Rows of the dataset's last day, whatever their failure value.

    The day is found first, so the filter reaches the scan as a literal: Parquet row
    groups (or date partitions) of other days are skipped.
    """
    day = latest_date(df) if day is None else day
    if day is None:
        return df.limit(0)
    return df.where(F.col("date") == F.lit(day))


def failure_records(df: DataFrame) -> DataFrame:
    """Every row flagged as a failure, with no de-duplication."""
    return df.where(F.col("failure") == 1)


def healthy_records(df: DataFrame) -> DataFrame:
    return df.where(F.col("failure") == 0)


def with_readings(df: DataFrame) -> DataFrame:
    """Rows with a value in smart_1_raw or any later column."""
    return df.where(has_readings())


def healthy_latest(df: DataFrame) -> DataFrame:
    return healthy_records(latest_snapshot(df))


def failed_cohort(df: DataFrame) -> DataFrame:
    """Failure rows that carry readings: the rows the failed cohort is mined from."""
    return with_readings(failure_records(df))


def failed_serials(df: DataFrame) -> DataFrame:
    """Distinct serial numbers that have a failure row (partial aggregation, skew-safe)."""
    return failure_records(df).select("serial_number").distinct()


def failed_drive_history(df: DataFrame) -> DataFrame:
    """All rows of every drive that ever failed, before and after the failure.

    A left semi join never repeats a row for a drive that failed twice. The failed serials
    are found first and sent to every task, so rows of other drives are never shuffled.
    """
    return df.join(few(checkpoint(failed_serials(df))), "serial_number", "left_semi")


def prepare_cohorts(df: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Both cohorts tagged by ``cohort``: 'failed' rows and 'latest' rows."""
    failed = failure_records(df).select(F.lit("failed").alias("cohort"), "*")
    latest = latest_snapshot(df, day).select(F.lit("latest").alias("cohort"), "*")
    return failed.unionByName(latest)
