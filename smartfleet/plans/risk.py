"""Failure risk jobs: which readings, ages and labels precede failures, and who fails next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet import storage
from smartfleet.operators import risk as R
from smartfleet.operators.cohorts import latest_date
from smartfleet.plans import sql_fragments as Q
from smartfleet.sources.tables import read_snapshot_table


def attribute_separation(spark: SparkSession, folder: str) -> DataFrame:
    """How well each raw reading alone tells failure records from healthy drives."""
    return R.attribute_separation(read_snapshot_table(spark, folder))


def survival_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """The share of each model's drives that survives to each month of power-on time."""
    return R.survival_by_age(read_snapshot_table(spark, folder))


def failure_trend_with_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Labels in the 30 days before failures, against drives of the same model and day."""
    return R.trend_with_controls(read_snapshot_table(spark, folder))


def failure_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The risk of failing within a week for every drive running a week before the last day.

    The model learns from earlier weeks whose outcome was known by then, and is stored.
    """
    df = read_snapshot_table(spark, folder)
    last = latest_date(df)
    if last is None:
        return spark.createDataFrame([], "serial_number string, failed boolean, score double")
    day = last - dt.timedelta(days=R.HORIZON)
    states = storage.checkpoint(R.weekly_states(df, day))
    model = R.train_risk(states.where(F.col("date") < F.lit(day)))
    if model is not None:
        model.save(storage.new_version_dir(storage.store_dir(spark, "risk_model", folder)))
    return R.risk_scores(states.where(F.col("date") == F.lit(day)), model)


# What the exact jobs return, stated in SQL over the snapshot table.
_VALUES = " UNION ALL ".join(
    f"SELECT '{c}' AS c, {c} AS v, failure AS f FROM smart_daily WHERE failure = 1 "
    f"OR (failure = 0 AND date = {Q.LATEST_DAY})" for c in R.RAW_COLUMNS)
ATTRIBUTE_SEPARATION_SQL = f"""
WITH h AS (SELECT c, v, count(v) FILTER (WHERE f = 1) AS nf, count(v) FILTER (WHERE f = 0) AS nh
           FROM ({_VALUES}) GROUP BY c, v),
r AS (SELECT *, coalesce(sum(nh) OVER (PARTITION BY c ORDER BY v NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM h)
SELECT c AS "column", sum(nf) AS failed_values, sum(nh) AS healthy_values,
       CASE WHEN sum(nf) > 0 AND sum(nh) > 0
            THEN sum(nf * (below + nh / 2)) / (sum(nf) * sum(nh)) END AS separation
FROM r GROUP BY c
"""
SURVIVAL_BY_AGE_SQL = f"""
WITH d AS (SELECT serial_number, date, max(model) AS model,
                  max(smart_9_raw) FILTER (WHERE smart_9_raw >= 0) AS h, max(failure) = 1 AS f
           FROM smart_daily GROUP BY serial_number, date),
a AS (SELECT *, last_value(h IGNORE NULLS) OVER (PARTITION BY serial_number ORDER BY date) AS hours,
             min(date) FILTER (WHERE f) OVER (PARTITION BY serial_number) AS first_failure FROM d),
m AS (SELECT model, hours // {R.HOURS_PER_MONTH} AS month, count(*) AS drive_days,
             count(*) FILTER (WHERE f) AS failures
      FROM a WHERE hours IS NOT NULL AND (first_failure IS NULL OR date <= first_failure)
      GROUP BY ALL)
SELECT *, exp(-sum(30 * failures / drive_days) OVER (PARTITION BY model ORDER BY month)) AS survival
FROM m
"""
FAILURE_TREND_WITH_CONTROLS_SQL = f"""
WITH d AS (SELECT serial_number, date, max(model) AS model,
                  list_distinct(flatten(list({Q.ITEMS}))) AS items
           FROM smart_daily GROUP BY serial_number, date),
f AS (SELECT serial_number, min(date) AS failed FROM smart_daily WHERE failure = 1
      GROUP BY serial_number),
c AS (SELECT * FROM d WHERE serial_number NOT IN (SELECT serial_number FROM f)),
n AS (SELECT date, model, count(*) AS n FROM c GROUP BY date, model),
x AS (SELECT d.*, date_diff('day', d.date, f.failed) AS k, n.n
      FROM d JOIN f USING (serial_number) JOIN n ON n.date = d.date AND n.model = d.model
      WHERE date_diff('day', d.date, f.failed) BETWEEN 0 AND 30),
t AS (SELECT k, count(*) AS cases FROM x GROUP BY k),
own AS (SELECT k, unnest(items) AS item, 1.0::DOUBLE AS own, 0.0::DOUBLE AS other FROM x),
ci AS (SELECT date, model, item, count(*) AS c FROM (SELECT date, model, unnest(items) AS item FROM c)
       GROUP BY ALL),
other AS (SELECT x.k, ci.item, 0.0::DOUBLE AS own, ci.c / x.n AS other
          FROM x JOIN ci ON ci.date = x.date AND ci.model = x.model)
SELECT CAST(k AS INTEGER) AS days_before, item, any_value(cases) AS cases,
       sum(own) / any_value(cases) AS case_share, sum(other) / any_value(cases) AS control_share
FROM (SELECT * FROM own UNION ALL SELECT * FROM other) JOIN t USING (k) GROUP BY k, item
"""
