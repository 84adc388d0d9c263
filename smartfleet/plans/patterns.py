"""Jobs on what precedes failures and when they pile up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smartfleet.operators import bursts, sequences
from smartfleet.plans import sql_fragments as Q
from smartfleet.sources.tables import read_snapshot_table


def failure_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of new value levels that at least a tenth of failed drives went through."""
    return sequences.frequent_sequences(sequences.gained_labels(read_snapshot_table(spark, folder)))


def failure_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, the days on which failures pile up most, and the chance of that."""
    return bursts.failure_bursts(read_snapshot_table(spark, folder))


# What the jobs return, stated in SQL over the snapshot table.
FAILURE_SEQUENCES_SQL = f"""
WITH RECURSIVE f AS (
  SELECT serial_number, min(date) AS failed_on FROM smart_daily WHERE failure = 1 GROUP BY ALL
), r AS (
  SELECT s.serial_number, s.date, f.failed_on, {Q.items_expr("s.")} AS items
  FROM smart_daily s LEFT JOIN f ON f.serial_number = s.serial_number
  WHERE f.failed_on IS NULL OR s.date <= f.failed_on
), d AS (
  SELECT serial_number, min(date) AS first_date, any_value(failed_on) AS failed_on FROM r GROUP BY ALL
), g AS (
  SELECT i.serial_number, i.item, min(i.date) AS date
  FROM (SELECT serial_number, date, unnest(items) AS item FROM r) i
  JOIN d ON d.serial_number = i.serial_number
  GROUP BY i.serial_number, i.item, d.first_date HAVING min(i.date) > d.first_date
), n AS (
  SELECT count(failed_on) AS failed, count(*) - count(failed_on) AS others FROM d
), shown(serial_number, sequence, length, date) AS (
  SELECT serial_number, item, 1, date FROM g
  UNION ALL
  SELECT s.serial_number, s.sequence || ' > ' || g.item, s.length + 1, g.date
  FROM shown s JOIN g ON g.serial_number = s.serial_number AND g.date > s.date
)
SELECT sequence, CAST(length AS INTEGER) AS length, count(failed_on) AS failed_drives,
       count(failed_on) / any_value(n.failed) AS failed_share,
       (count(*) - count(failed_on)) / nullif(any_value(n.others), 0) AS healthy_share
FROM shown JOIN d USING (serial_number), n GROUP BY sequence, length
HAVING count(failed_on) >= greatest(1, ceil(0.1::DOUBLE * any_value(n.failed)))
"""

#: Without the p-value, which is drawn at random.
FAILURE_BURST_WINDOWS_SQL = """
WITH d AS (
  SELECT serial_number, date, max(model) AS model, coalesce(bool_or(failure = 1), false) AS failed
  FROM smart_daily GROUP BY ALL
), k AS (
  SELECT *, min(date) FILTER (WHERE failed) OVER (PARTITION BY serial_number) AS failed_on FROM d
), m AS (
  SELECT model, date, count(*) AS n, count(*) FILTER (WHERE failed) AS c
  FROM k WHERE failed_on IS NULL OR date <= failed_on GROUP BY ALL
), t AS (SELECT model, sum(n) AS all_n, sum(c) AS all_c FROM m GROUP BY model
), w AS (
  SELECT a.model, a.date AS first_date, b.date AS last_date, any_value(all_c) AS all_c,
         sum(m.c) AS failures, any_value(all_c) * sum(m.n) / any_value(all_n) AS expected
  FROM m a JOIN m b ON b.model = a.model AND b.date BETWEEN a.date AND a.date + 29
  JOIN m ON m.model = a.model AND m.date BETWEEN a.date AND b.date
  JOIN t ON t.model = a.model WHERE a.c > 0 AND b.c > 0 GROUP BY a.model, a.date, b.date
), s AS (
  SELECT *, failures * ln(failures / expected) + CASE WHEN failures = all_c THEN 0 ELSE
         (all_c - failures) * ln((all_c - failures) / (all_c - expected)) END AS score
  FROM w WHERE failures > expected
)
SELECT model, first_date, last_date, failures, expected, score FROM s
QUALIFY row_number() OVER (PARTITION BY model ORDER BY round(score, 9) DESC, first_date, last_date) = 1
"""
