"""What tells failing drives from healthy ones: single readings, age, labels and a model."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smartfleet.functions.items import bin_condition
from smartfleet.layout import READING_COLUMNS, Bin, default_bins
from smartfleet.operators.cohorts import latest_date
from smartfleet.operators.history import ERROR_COUNTERS, first_failures
from smartfleet.storage import checkpoint

RAW_COLUMNS = tuple(c for c in READING_COLUMNS if c.endswith("_raw"))


# -- single readings -------------------------------------------------------------------

def attribute_separation(df: DataFrame, columns: tuple[str, ...] = RAW_COLUMNS) -> DataFrame:
    """Per column: the chance that a failure row's value exceeds a healthy last-day row's.

    Equal values count half, so 0.5 says nothing. Values are counted first. The counts are
    then range-partitioned by value, and each range adds up its own pairs; how many healthy
    values lie below a whole range follows from one total per range. So neither pairs are
    formed nor one column's values gathered in one task.
    """
    cohorts = df.where((F.col("failure") == 1)
                       | ((F.col("failure") == 0) & (F.col("date") == F.lit(latest_date(df)))))
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                        for c in columns])
    counts = checkpoint(
        cohorts.select("failure", F.inline(entries)).where(F.col("value").isNotNull())
        .groupBy("column", "value").agg(F.sum("failure").alias("failed"),
                                        F.sum(1 - F.col("failure")).alias("healthy")))
    earlier = (Window.unboundedPreceding, -1)
    within = Window.partitionBy("column", "part").orderBy("value").rowsBetween(*earlier)
    across = Window.partitionBy("column").orderBy("part").rowsBetween(*earlier)

    def pairs(failed: str, doubled: Column) -> Column:  # twice the pairs, so halves stay exact
        return F.sum(F.col(failed).cast("decimal(18,0)") * doubled.cast("decimal(19,0)"))

    ranges = (counts.repartitionByRange("column", "value")
              .withColumn("part", F.spark_partition_id())
              .withColumn("below", F.coalesce(F.sum("healthy").over(within), F.lit(0)))
              .groupBy("column", "part").agg(
                  pairs("failed", 2 * F.col("below") + F.col("healthy")).alias("inside"),
                  F.sum("failed").alias("failed"), F.sum("healthy").alias("healthy")))
    totals = (ranges.withColumn("below", F.coalesce(F.sum("healthy").over(across), F.lit(0)))
              .groupBy("column").agg(
                  (F.sum("inside") + pairs("failed", 2 * F.col("below"))).alias("pairs"),
                  F.sum("failed").alias("failed"), F.sum("healthy").alias("healthy")))
    every = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    possible = 2.0 * F.col("failed") * F.col("healthy")
    return every.join(totals, "column", "left").select(
        "column", F.coalesce("failed", F.lit(0)).alias("failed_values"),
        F.coalesce("healthy", F.lit(0)).alias("healthy_values"),
        F.when(possible > 0, F.col("pairs").cast("double") / possible).alias("separation"))


# -- age -------------------------------------------------------------------------------

HOURS_PER_MONTH = 720


def survival_by_age(df: DataFrame) -> DataFrame:
    """Per model and month of power-on time: drive-days, failures, and the share surviving.

    Days after a drive's first failure are left out. A day without power-on hours takes the
    drive's last known ones. Windows hold one row per day of a drive or month of a model.
    """
    hours = F.when(F.col("smart_9_raw") >= 0, F.col("smart_9_raw"))
    days = df.groupBy("serial_number", "date").agg(
        F.max("model").alias("model"), F.max(hours).alias("hours"),
        F.coalesce(F.bool_or(F.col("failure") == 1), F.lit(False)).alias("failed"))
    so_far = (Window.partitionBy("serial_number").orderBy("date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    aged = (days.withColumn("hours", F.last("hours", ignorenulls=True).over(so_far))
            .withColumn("over", F.coalesce(F.bool_or("failed").over(earlier), F.lit(False)))
            .where(~F.col("over") & F.col("hours").isNotNull()))
    months = aged.groupBy("model", F.expr(f"hours div {HOURS_PER_MONTH}").alias("month")).agg(
        F.count("*").alias("drive_days"), F.count_if("failed").alias("failures"))
    up_to = (Window.partitionBy("model").orderBy("month")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hazard = 30 * F.col("failures") / F.col("drive_days")
    return months.withColumn("survival", F.exp(-F.sum(hazard).over(up_to)))


# -- labels before a failure, against drives that never fail ---------------------------

def trend_with_controls(df: DataFrame, before: int = 30,
                        bins: list[Bin] | None = None) -> DataFrame:
    """How common each label is ``days_before`` a failure, and on the same days among drives
    of the same model that never fail.

    Labels are counted per date, model and days before the failure; cases meet their controls
    only as such counts, never drive by drive.
    """
    bins = default_bins() if bins is None else bins
    names = [f"b{i}" for i in range(len(bins))]
    days = df.groupBy("serial_number", "date").agg(
        F.max("model").alias("model"),
        *[F.expr(f"bool_or({bin_condition(b)})").alias(n) for b, n in zip(bins, names)])
    left = F.datediff("first_failure", "date")
    counts = checkpoint(
        days.join(first_failures(df), "serial_number", "left")
        .where(F.col("first_failure").isNull() | left.between(0, before))
        .groupBy("date", "model", left.alias("days_before"))
        .agg(F.count("*").alias("n"), *[F.count_if(n).alias(n) for n in names]))
    controls = counts.where("days_before IS NULL").select(
        "date", "model", *[(F.col(n) / F.col("n")).alias(f"control_{n}") for n in names])
    shares = (counts.where("days_before IS NOT NULL").join(controls, ["date", "model"])
              .groupBy("days_before").agg(
                  F.sum("n").alias("cases"), *[F.sum(n).alias(n) for n in names],
                  *[F.sum(F.col("n") * F.col(f"control_{n}")).alias(f"control_{n}")
                    for n in names]))
    entries = F.array(*[
        F.struct(F.lit(b.item).alias("item"), (F.col(n) / F.col("cases")).alias("case_share"),
                 (F.col(f"control_{n}") / F.col("cases")).alias("control_share"))
        for b, n in zip(bins, names)])
    return (shares.select("days_before", "cases", F.inline(entries))
            .where((F.col("case_share") > 0) | (F.col("control_share") > 0))
            .select("days_before", "item", "cases", "case_share", "control_share"))


# -- a model of failures within a week -------------------------------------------------

HORIZON = 7
FEATURES = ("errors", "rise", *ERROR_COUNTERS)


def weekly_states(df: DataFrame, day: dt.date) -> DataFrame:
    """Each running drive on ``day`` and every seventh day before it, with model features.

    Features are logarithms: of the summed error counters, of their rise since the drive's
    state before, and of each counter. Several rows of a day count by their largest values.
    ``failed`` says whether the drive failed within the next week.
    """
    counters = [F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)) for c in ERROR_COUNTERS]
    total = sum(counters[1:], counters[0])
    states = (df.where((F.col("date") <= F.lit(day))
                       & (F.datediff(F.lit(day), "date") % HORIZON == 0))
              .groupBy("serial_number", "date").agg(
                  F.max(total).alias("total"),
                  *[F.log1p(F.max(c)).alias(n) for c, n in zip(counters, ERROR_COUNTERS)]))
    before = F.lag("total").over(Window.partitionBy("serial_number").orderBy("date"))
    states = states.select(
        "serial_number", "date", *ERROR_COUNTERS, F.log1p("total").alias("errors"),
        F.log1p(F.greatest(F.coalesce(F.col("total") - before, F.lit(0)), F.lit(0))).alias("rise"))
    ahead = F.datediff("first_failure", "date")
    return (states.join(first_failures(df), "serial_number", "left")
            .where(F.col("first_failure").isNull() | (ahead > 0))
            .withColumn("failed", F.coalesce(ahead <= HORIZON, F.lit(False)))
            .drop("first_failure"))


def train_risk(states: DataFrame) -> PipelineModel | None:
    """A logistic regression on weekly states, both classes weighted alike; None if no drive
    in them failed or none survived."""
    counts = {r["failed"]: r["count"] for r in states.groupBy("failed").count().collect()}
    if len(counts) < 2:
        return None
    total = sum(counts.values())
    weighted = states.select(
        *FEATURES, F.col("failed").cast("double").alias("label"),
        F.when(F.col("failed"), total / counts[True]).otherwise(total / counts[False])
        .alias("weight"))
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=0.05)]).fit(weighted)


def risk_scores(states: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``serial_number, failed, score``; without a model every drive scores 0."""
    if model is None:
        return states.select("serial_number", "failed", F.lit(0.0).alias("score"))
    return model.transform(states).select(
        "serial_number", "failed", vector_to_array("probability")[1].alias("score"))
