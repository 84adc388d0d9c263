"""Picking rows of the wide snapshot table by keys, without moving the other rows.

Spark can't foresee how few keys a filter or an aggregation leaves. From a certain table
size on it would shuffle and sort the whole table for a join with them. The keys are
therefore stored and counted first, and sent to every task if they are few enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smartfleet.storage import checkpoint

# More keys than this are not sent to every task.
MOST_KEYS = 4_000_000


def few(keys: DataFrame) -> DataFrame:
    """Stored ``keys``, marked for broadcast unless there are too many of them."""
    return F.broadcast(keys) if keys.count() <= MOST_KEYS else keys


def drive_day() -> Column:
    """One number for a row's drive and day. Others can share it, so it only narrows a search."""
    return F.xxhash64("serial_number", "date")


def on_drive_days(df: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of ``df`` on the drive-days in ``days``, and perhaps a few rows of others."""
    listed = checkpoint(days.select(drive_day().alias("_day")))
    return df.join(few(listed), drive_day() == F.col("_day"), "left_semi")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Snapshot rows without exact repeats.

    Repeats share their drive and day, so only rows of drive-days that occur more than once
    are compared as whole records. Where most do, all rows are.
    """
    repeated = checkpoint(df.groupBy(drive_day().alias("_day")).agg(F.count("*").alias("n"))
                          .where("n > 1").select("_day"))
    if repeated.count() > MOST_KEYS:
        return df.distinct()
    same_day = drive_day() == F.col("_day")
    return (df.join(F.broadcast(repeated), same_day, "left_anti")
            .unionByName(df.join(F.broadcast(repeated), same_day, "left_semi").distinct()))
