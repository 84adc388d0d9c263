"""Per-drive jobs and data-quality checks on the snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet import storage
from smartfleet.functions.records import as_records
from smartfleet.layout import LAYOUT
from smartfleet.operators import history as H
from smartfleet.operators.selection import distinct_rows
from smartfleet.plans import sql_fragments as Q
from smartfleet.sources import writers
from smartfleet.sources.tables import read_snapshot_table


def drive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each drive's model, first and last day, records, days and failures."""
    return H.drive_summary(read_snapshot_table(spark, folder)).select(
        "serial_number", "model", "models", "first_date", "last_date", "records", "days",
        "failures", "first_failure")


def drive_latest_record(spark: SparkSession, folder: str) -> DataFrame:
    """Each drive's own newest row (unlike the dataset's last day)."""
    return as_records(H.latest_record(read_snapshot_table(spark, folder)))


def post_failure_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a drive reported after its first failure."""
    return as_records(H.post_failure_records(read_snapshot_table(spark, folder)),
                      "first_failure", "days_after")


def drive_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    return H.missing_days(read_snapshot_table(spark, folder))


def drive_record_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Every row numbered newest first within its drive, with the drive's row count."""
    return H.record_offsets(read_snapshot_table(spark, folder)).select(
        "serial_number", F.col("offset").cast("int"), "date", "failure", "records")


def counter_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose power-on hours, power cycles or load cycles went down."""
    return H.counter_regressions(read_snapshot_table(spark, folder))


def drive_failure_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """For each failed drive, how long before its failure the error counters began rising."""
    return H.failure_lead_times(read_snapshot_table(spark, folder))


def snapshot_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return H.duplicate_keys(read_snapshot_table(spark, folder))


def write_distinct_snapshots(spark: SparkSession, df: DataFrame, table_dir: str) -> str:
    """Store ``df`` without exact repeated rows, partitioned by date, as a new version."""
    return writers.write_versioned(distinct_rows(df), table_dir, partition_by="date")


def distinct_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact repeated rows; stores the clean table partitioned by date."""
    path = write_distinct_snapshots(spark, read_snapshot_table(spark, folder),
                                    storage.store_dir(spark, "distinct_snapshots", folder))
    return as_records(spark.read.parquet(path))


# What the jobs return, stated in SQL over the snapshot table.
_NEWEST = Q.ORDER_NEWEST_FIRST
DRIVE_SUMMARY_SQL = f"""
WITH last_model AS (
  SELECT serial_number, model FROM (
    SELECT serial_number, model,
           row_number() OVER (PARTITION BY serial_number ORDER BY date DESC, model DESC) AS rn
    FROM smart_daily) WHERE rn = 1)
SELECT s.serial_number, m.model, count(DISTINCT s.model) AS models, min(date) AS first_date,
       max(date) AS last_date, count(*) AS records, count(DISTINCT date) AS days,
       count(*) FILTER (WHERE failure = 1) AS failures,
       min(date) FILTER (WHERE failure = 1) AS first_failure
FROM smart_daily s JOIN last_model m USING (serial_number)
GROUP BY s.serial_number, m.model
"""
DRIVE_LATEST_RECORD_SQL = f"""
SELECT {Q.RECORD} FROM (
  SELECT *, row_number() OVER (PARTITION BY serial_number ORDER BY {_NEWEST}) AS rn
  FROM smart_daily) WHERE rn = 1
"""
POST_FAILURE_RECORDS_SQL = f"""
SELECT f.first_failure, CAST(date_diff('day', f.first_failure, s.date) AS INTEGER) AS days_after,
       {Q.RECORD}
FROM smart_daily s JOIN (SELECT serial_number, min(date) AS first_failure FROM smart_daily
                         WHERE failure = 1 GROUP BY serial_number) f USING (serial_number)
WHERE s.date > f.first_failure
"""
DRIVE_MISSING_DAYS_SQL = """
WITH d AS (SELECT DISTINCT serial_number, date FROM smart_daily),
g AS (SELECT serial_number, date,
             date_diff('day', lag(date) OVER (PARTITION BY serial_number ORDER BY date), date) - 1
               AS gap FROM d)
SELECT serial_number, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
       date_diff('day', min(date), max(date)) + 1 AS span,
       date_diff('day', min(date), max(date)) + 1 - count(*) AS missing,
       coalesce(max(gap), 0) AS longest_gap
FROM g GROUP BY serial_number
"""
DRIVE_RECORD_OFFSETS_SQL = f"""
SELECT serial_number,
       CAST(row_number() OVER (PARTITION BY serial_number ORDER BY {_NEWEST}) - 1 AS INTEGER)
         AS "offset",
       date, failure, count(*) OVER (PARTITION BY serial_number) AS records
FROM smart_daily
"""
SNAPSHOT_DUPLICATES_SQL = f"""
SELECT serial_number, date, sum(c) AS copies, count(*) AS versions FROM (
  SELECT serial_number, date, count(*) AS c FROM smart_daily GROUP BY {", ".join(LAYOUT)})
GROUP BY serial_number, date HAVING sum(c) > 1
"""
DISTINCT_SNAPSHOTS_SQL = f"SELECT {Q.RECORD} FROM (SELECT DISTINCT * FROM smart_daily)"
COUNTER_REGRESSIONS_SQL = " UNION ALL ".join(f"""
SELECT serial_number, CAST(o AS INTEGER) AS "offset", date, previous_date, '{c}' AS "column",
       value, previous_value FROM (
  SELECT serial_number, date,
         row_number() OVER w - 1 AS o, {c} AS value,
         lead(date) OVER w AS previous_date, lead({c}) OVER w AS previous_value
  FROM smart_daily WINDOW w AS (PARTITION BY serial_number ORDER BY {_NEWEST}))
WHERE value < previous_value""" for c in H.GROWING_COUNTERS)
_RISE = " OR ".join(f"coalesce({c} > lead({c}) OVER w, false)" for c in H.ERROR_COUNTERS)
DRIVE_FAILURE_LEAD_TIME_SQL = f"""
WITH f AS (SELECT serial_number, min(date) AS first_failure FROM smart_daily
           WHERE failure = 1 GROUP BY serial_number),
b AS (SELECT s.* FROM smart_daily s JOIN f USING (serial_number) WHERE s.date <= f.first_failure),
r AS (SELECT serial_number, date, {_RISE} AS rose
      FROM b WINDOW w AS (PARTITION BY serial_number ORDER BY {_NEWEST})),
g AS (SELECT serial_number, min(date) AS first_rise, count(*) AS rising_records
      FROM r WHERE rose GROUP BY serial_number)
SELECT f.serial_number, f.first_failure, g.first_rise,
       CAST(date_diff('day', g.first_rise, f.first_failure) AS INTEGER) AS lead_days,
       coalesce(g.rising_records, 0) AS rising_records
FROM f LEFT JOIN g USING (serial_number)
"""
