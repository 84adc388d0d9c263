"""Fleet statistics jobs: daily temperature, size and capacity, failures, column fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smartfleet import storage
from smartfleet.layout import DEFAULT_TEMPERATURE, LAYOUT, NUMERIC_COLUMNS, TEMPERATURE_COLUMN
from smartfleet.operators import stats as S
from smartfleet.sources import writers
from smartfleet.sources.tables import read_snapshot_table


def daily_fleet_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily temperature statistics, row count and capacity; writes the report."""
    stats = storage.checkpoint(S.daily_fleet_stats(read_snapshot_table(spark, folder)))
    writers.write_report(stats, storage.new_run_dir(spark, "daily_fleet_stats"), "date")
    return stats


def failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rows per day, days without failures included; writes 'date,count' lines."""
    report = storage.checkpoint(S.daily_failures(read_snapshot_table(spark, folder)))
    writers.write_daily_failures(report, storage.new_run_dir(spark, "failure_report"))
    return report


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The 95 columns ranked by fill count; writes '<index>,<name>,<count>' lines."""
    profile = storage.checkpoint(S.column_profile(read_snapshot_table(spark, folder)))
    writers.write_column_profile(profile, storage.new_run_dir(spark, "column_profile"))
    return profile


def column_positive_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric column: rows above zero and non-null rows."""
    return S.column_positive_counts(read_snapshot_table(spark, folder))


def column_fill_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and column: the model's rows and its non-null rows."""
    return S.column_fill_by_model(read_snapshot_table(spark, folder))


def daily_failures_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return S.daily_failures_by_model(read_snapshot_table(spark, folder))


def model_fleet_daily(spark: SparkSession, folder: str) -> DataFrame:
    return S.model_fleet_daily(read_snapshot_table(spark, folder))


def model_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Failed drives per drive-year for each model, with the counts behind it."""
    return S.model_failure_rates(read_snapshot_table(spark, folder))


def approx_daily_temperature_median(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_daily_temperature(read_snapshot_table(spark, folder))


def approx_distinct_drives_daily(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_distinct_drives(read_snapshot_table(spark, folder))


# What the jobs return, stated in SQL over the snapshot table.
def _per_column(columns, select: str, source: str = "smart_daily", group: str = "") -> str:
    parts = [select.format(i=LAYOUT.index(c), c=c) + f" FROM {source}" + group for c in columns]
    return " UNION ALL ".join(parts)


DAILY_FLEET_STATS_SQL = f"""
SELECT date, avg(coalesce({TEMPERATURE_COLUMN}, {DEFAULT_TEMPERATURE})) AS temp_mean,
       stddev_pop(coalesce({TEMPERATURE_COLUMN}, {DEFAULT_TEMPERATURE})) AS temp_stddev,
       min({TEMPERATURE_COLUMN}) AS temp_min, max({TEMPERATURE_COLUMN}) AS temp_max,
       count(*) AS drive_count,
       CAST(sum(CASE WHEN capacity_bytes > 0 THEN capacity_bytes ELSE 0 END) AS DECIMAL(38,0))
         AS capacity_bytes
FROM smart_daily GROUP BY date
"""
FAILURE_REPORT_SQL = (
    "SELECT date, count(*) FILTER (WHERE failure = 1) AS failures FROM smart_daily GROUP BY date")
COLUMN_PROFILE_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n_values DESC, column_index) AS INTEGER) AS rank, "
    "column_index, column_name, n_values FROM ("
    + _per_column(LAYOUT, "SELECT CAST({i} AS INTEGER) AS column_index, '{c}' AS column_name, "
                          "count({c}) AS n_values") + ")")
COLUMN_POSITIVE_COUNTS_SQL = _per_column(
    NUMERIC_COLUMNS, "SELECT CAST({i} AS INTEGER) AS column_index, '{c}' AS column_name, "
                     "count(*) FILTER (WHERE {c} > 0) AS n_positive, count({c}) AS n_values")
COLUMN_FILL_BY_MODEL_SQL = _per_column(
    LAYOUT, "SELECT model, CAST({i} AS INTEGER) AS column_index, '{c}' AS column_name, "
            "count(*) AS rows, count({c}) AS n_values", group=" GROUP BY model")
DAILY_FAILURES_BY_MODEL_SQL = (
    "SELECT date, model, count(*) AS rows, count(*) FILTER (WHERE failure = 1) AS failures "
    "FROM smart_daily GROUP BY date, model")
MODEL_FLEET_DAILY_SQL = (
    "SELECT date, model, count(DISTINCT serial_number) AS drives, count(*) AS rows, "
    "CAST(sum(CASE WHEN capacity_bytes > 0 THEN capacity_bytes ELSE 0 END) AS DECIMAL(38,0)) "
    "AS capacity_bytes FROM smart_daily GROUP BY date, model")
MODEL_FAILURE_RATES_SQL = """
WITH d AS (SELECT model, serial_number, date, count(*) FILTER (WHERE failure = 1) AS fails
           FROM smart_daily GROUP BY model, serial_number, date),
s AS (SELECT model, serial_number, count(*) AS days, sum(fails) AS fails
      FROM d GROUP BY model, serial_number)
SELECT model, count(*) AS drives, sum(days) AS drive_days,
       count(*) FILTER (WHERE fails > 0) AS failed_drives, sum(fails) AS failure_rows,
       count(*) FILTER (WHERE fails > 0) / sum(days) * 365.0 AS annualized_failure_rate
FROM s GROUP BY model
"""
