"""Aggregations over snapshot rows: daily fleet statistics, failures and column fill.

All are single ``groupBy().agg()`` passes with partial (map-side) aggregation, so a day
or model holding a large share of the rows costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smartfleet.functions.sql import ident, text
from smartfleet.layout import DEFAULT_TEMPERATURE, LAYOUT, NUMERIC_COLUMNS, TEMPERATURE_COLUMN


def positive_capacity_sum(col: str = "capacity_bytes") -> Column:
    """Exact sum of the positive capacities (0 if none), as ``decimal(38,0)``."""
    c = F.col(col)
    return F.sum(F.when(c > 0, c).otherwise(F.lit(0)).cast("decimal(38,0)")).cast(
        "decimal(38,0)")


def daily_fleet_stats(df: DataFrame, *more: Column,
                      default_temperature: int = DEFAULT_TEMPERATURE) -> DataFrame:
    """Per day: temperature mean and population deviation (missing read as the default),
    lowest and highest reported temperature, row count and total positive capacity, and
    any ``more`` aggregates, in one pass."""
    t = F.col(TEMPERATURE_COLUMN)
    filled = F.coalesce(t, F.lit(default_temperature))
    return df.groupBy("date").agg(
        F.avg(filled).alias("temp_mean"),
        F.stddev_pop(filled).alias("temp_stddev"),
        F.min(t).alias("temp_min"),
        F.max(t).alias("temp_max"),
        F.count("*").alias("drive_count"),
        F.coalesce(positive_capacity_sum(), F.lit(0).cast("decimal(38,0)")).alias(
            "capacity_bytes"),
        *more)


def failure_count() -> Column:
    return F.count_if(F.col("failure") == 1).alias("failures")


def daily_failures(df: DataFrame) -> DataFrame:
    """Failure rows per day present in ``df``, 0 for days without one."""
    return df.groupBy("date").agg(failure_count())


def per_column(measures: dict[str, str], columns=LAYOUT) -> Column:
    """One aggregate expression: an array with a struct of measures per layout column.

    ``measures`` maps an output name to an aggregate template over ``{c}``; the result is
    unnested with ``inline`` into one row per column.
    """
    entries = []
    for c in columns:
        fields = [f"'column_index', {LAYOUT.index(c)}", f"'column_name', {text(c)}"]
        fields += [f"'{m}', {t.format(c=ident(c))}" for m, t in measures.items()]
        entries.append("named_struct(" + ", ".join(fields) + ")")
    return F.expr("array(" + ", ".join(entries) + ")")


def column_fill_counts(df: DataFrame, columns: tuple[str, ...] = LAYOUT) -> DataFrame:
    """Non-null rows of each column (zeros and negatives count): one scan, one aggregate."""
    return df.agg(per_column({"n_values": "count({c})"}, columns).alias("_c")).select(
        F.inline("_c"))


def rank_columns(counts: DataFrame) -> DataFrame:
    """Rank columns by fill count, descending, ties by layout position.

    The input has one row per layout column, so the single-partition window is bounded.
    """
    w = Window.orderBy(F.col("n_values").desc(), F.col("column_index").asc())
    return counts.select(F.row_number().over(w).cast("int").alias("rank"),
                         F.col("column_index").cast("int").alias("column_index"),
                         "column_name", F.col("n_values").cast("long").alias("n_values"))


def column_profile(df: DataFrame) -> DataFrame:
    return rank_columns(column_fill_counts(df))


def column_positive_counts(df: DataFrame, columns: tuple[str, ...] = NUMERIC_COLUMNS) -> DataFrame:
    measures = {"n_positive": "count_if({c} > 0)", "n_values": "count({c})"}
    return df.agg(per_column(measures, columns).alias("_c")).select(F.inline("_c"))


def column_fill_by_model(df: DataFrame, columns: tuple[str, ...] = LAYOUT) -> DataFrame:
    wide = df.groupBy("model").agg(F.count("*").alias("rows"),
                                   per_column({"n_values": "count({c})"}, columns).alias("_c"))
    return wide.select("model", "rows", F.inline("_c")).select(
        "model", "column_index", "column_name", "rows", "n_values")


def daily_failures_by_model(df: DataFrame) -> DataFrame:
    return df.groupBy("date", "model").agg(
        F.count("*").alias("rows"), F.count_if(F.col("failure") == 1).alias("failures"))


def model_fleet_daily(df: DataFrame) -> DataFrame:
    """Per day and model: distinct drives, rows and positive capacity.

    Distinct drives come from a first aggregation by (date, model, serial), which also
    pre-sums rows and capacity, so the second level sees one row per drive-day.
    """
    per_drive = df.groupBy("date", "model", "serial_number").agg(
        F.count("*").alias("rows"), positive_capacity_sum().alias("cap"))
    return per_drive.groupBy("date", "model").agg(
        F.count("*").alias("drives"), F.sum("rows").alias("rows"),
        F.coalesce(F.sum("cap"), F.lit(0)).cast("decimal(38,0)").alias("capacity_bytes"))


def approx_daily_temperature(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: non-null temperatures and approximate median and 95th percentile."""
    t = F.col(TEMPERATURE_COLUMN)
    q = F.percentile_approx(t, [0.5, 0.95], accuracy)
    return (df.where(t.isNotNull()).groupBy("date")
            .agg(F.count(t).alias("n"), q.alias("q"))
            .select("date", "n", F.col("q")[0].cast("long").alias("median"),
                    F.col("q")[1].cast("long").alias("p95")))


def approx_distinct_drives(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    return df.groupBy("date").agg(
        F.approx_count_distinct("serial_number", rsd).alias("drives"),
        F.count("*").alias("rows"))


def model_failure_rates(df: DataFrame) -> DataFrame:
    """Per model: drives, drive-days, failed drives, failure rows and the annualized rate.

    The rate is failed drives per drive-year (``failed_drives / drive_days * 365``), the
    usual fleet measure. Drive-days and failed drives come from distinct (drive, day) and
    (drive) pairs, found by stacked partial aggregations.
    """
    per_day = df.groupBy("model", "serial_number", "date").agg(
        F.count_if(F.col("failure") == 1).alias("fails"))
    per_drive = per_day.groupBy("model", "serial_number").agg(
        F.count("*").alias("days"), F.sum("fails").alias("fails"))
    return (per_drive.groupBy("model").agg(
        F.count("*").alias("drives"), F.sum("days").alias("drive_days"),
        F.count_if(F.col("fails") > 0).alias("failed_drives"),
        F.sum("fails").alias("failure_rows"))
        .withColumn("annualized_failure_rate",
                    F.col("failed_drives") / F.col("drive_days") * F.lit(365.0)))
