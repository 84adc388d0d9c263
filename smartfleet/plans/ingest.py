"""Ingest jobs: incoming CSV lines to typed snapshot rows, rejects, reports and merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet import storage
from smartfleet.functions.records import as_records, from_records
from smartfleet.layout import (
    DEFAULT_TEMPERATURE, HEADER_LINE, LAYOUT, READING_COLUMNS, TEMPERATURE_COLUMN)
from smartfleet.operators import ingest as I
from smartfleet.operators import stats as S
from smartfleet.plans.sql_fragments import RECORD
from smartfleet.sources import snapshot_store, writers
from smartfleet.sources.tables import (
    CSV_LINES, read_csv_lines, read_snapshot_table, table_path)


def classified_lines(spark: SparkSession, folder: str) -> DataFrame:
    return I.classify(read_csv_lines(spark, folder))


def typed_rows(classified: DataFrame) -> DataFrame:
    """Kept lines as records (key columns and ``readings``) with file name and line number."""
    return I.kept_records(classified).select(*I.RECORD_FIELDS, "file_name", "line_no")


def ingest_snapshot_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse incoming CSV lines into typed rows; writes rows, rejects and bad-header files."""
    classified = storage.checkpoint(classified_lines(spark, folder))
    out = storage.new_run_dir(spark, "ingest_snapshot_csv")
    writers.write_parquet(typed_rows(classified), f"{out}/rows")
    writers.write_parquet(I.quarantine(classified), f"{out}/quarantine")
    bad = (I.file_summary(classified).where(~F.col("header_ok"))
           .select("file_name", "file_modified", "lines"))
    writers.write_report(bad, f"{out}/bad_header_files")
    return spark.read.parquet(f"{out}/rows")


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming lines that cannot become snapshot rows, with the reason."""
    return I.quarantine(classified_lines(spark, folder))


def csv_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per incoming file: header verdict and line counts by outcome."""
    return I.file_summary(classified_lines(spark, folder))


def merged_home(spark: SparkSession, folder: str) -> str:
    """Where the merged snapshot table and what derives from it are stored.

    They belong to the snapshot table as it is and to incoming files that are only added to.
    """
    return storage.growing_dir(spark, storage.store_dir(spark, "merged", folder),
                               table_path(folder, CSV_LINES))


def merge_records(spark: SparkSession, folder: str, kept: DataFrame) -> str:
    """Upsert kept incoming records into the stored snapshot table, newest file winning.

    The stored table is created from the snapshot table on first use (identical repeated
    rows reduced to one); each run rewrites only the days on which its batch changes rows.
    Returns the table's folder.
    """
    table = f"{merged_home(spark, folder)}/snapshot_table"
    if not snapshot_store.exists(spark, table):
        snapshot_store.initialize(spark, table, read_snapshot_table(spark, folder))
    snapshot_store.merge(spark, table, from_records(I.newest_per_key(kept)))
    return table


def merge_snapshot_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot table with the incoming files merged in: one current row per drive and day."""
    table = merge_records(spark, folder, I.kept_records(classified_lines(spark, folder)))
    return as_records(snapshot_store.read_current(spark, table))


def _changed_days(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``fresh`` that ``stored`` lacks; deviations count to nine digits, as their
    last digits depend on the order in which partial results meet."""
    def comparable(df: DataFrame) -> DataFrame:
        return df.select(*[F.round(c, 9).alias(c) if c == "temp_stddev" else c
                           for c in fresh.columns])
    return fresh.join(comparable(fresh).exceptAll(comparable(stored)).select("date"),
                      "date", "left_semi")


def refresh_fleet_report(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the incoming files and bring the stored daily fleet report up to date.

    Only days written in the snapshot table since the last report are computed again, and
    only those whose figures changed are written. ``new_rows`` and ``replaced_rows`` count a
    day's incoming drives that the delivered snapshots lacked or had.
    """
    kept = storage.checkpoint(I.kept_records(classified_lines(spark, folder)))
    table = merge_records(spark, folder, kept)
    report = f"{merged_home(spark, folder)}/fleet_report"
    days = snapshot_store.days_since(spark, table, report)
    if days:
        fresh = storage.checkpoint(S.daily_fleet_stats(
            snapshot_store.read_current(spark, table, days), S.failure_count()))
        before = snapshot_store.read_days(spark, report, days)
        changed = fresh if before is None else storage.checkpoint(_changed_days(fresh, before))
        if changed.isEmpty():
            snapshot_store.commit(spark, report, storage.run_id())
        else:
            snapshot_store.write_days(spark, report, changed)

    keys = ["serial_number", "date"]
    arrived = storage.checkpoint(kept.select(*keys).distinct())
    dates = [r["date"] for r in arrived.select("date").distinct().collect()]
    known = (read_snapshot_table(spark, folder).select(*keys).where(F.col("date").isin(dates))
             .distinct().withColumn("known", F.lit(True)))
    taken = (arrived.join(known, keys, "left")
             .groupBy("date").agg(F.count_if(F.col("known").isNull()).alias("new_rows"),
                                  F.count("known").alias("replaced_rows")))
    current = snapshot_store.read_days(spark, report)
    if current is None:  # no rows at all
        current = S.daily_fleet_stats(snapshot_store.read_current(spark, table), S.failure_count())
    return current.join(taken, "date", "left").select(
        "date", "drive_count", "failures", "temp_mean", "temp_stddev", "temp_min", "temp_max",
        "capacity_bytes", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("new_rows", "replaced_rows")])


# What the jobs return, stated in SQL over the incoming lines and the snapshot table.
def _parsed_fields() -> str:
    num = "CASE WHEN regexp_full_match(fs[{i}], '-?[0-9]+') THEN TRY_CAST(fs[{i}] AS {t}) END"
    cols = [
        "CASE WHEN regexp_full_match(fs[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "THEN CAST(try_strptime(fs[1], '%Y-%m-%d') AS DATE) END AS date",
        "nullif(fs[2], '') AS serial_number", "nullif(fs[3], '') AS model",
        num.format(i=4, t="BIGINT") + " AS capacity_bytes",
        num.format(i=5, t="INTEGER") + " AS failure",
    ]
    cols += [num.format(i=6 + k, t="BIGINT") + f" AS {c}" for k, c in enumerate(READING_COLUMNS)]
    return ", ".join(cols)


CLASSIFIED_LINES_SQL = f"""
WITH l AS (
  SELECT line_id, file_name, file_modified, line_no, regexp_replace(line, '\\r$', '') AS t
  FROM smart_csv_lines
), f AS (
  SELECT file_name, min(line_no) AS first_no, arg_min(t, line_no) = '{HEADER_LINE}' AS ok,
         max(file_modified) AS modified
  FROM l GROUP BY file_name
), p AS (
  SELECT l.line_id, l.file_name, f.modified AS file_modified, l.line_no, l.t, f.ok,
         f.first_no, len(string_split(l.t, ',')) AS nf, {_parsed_fields()}
  FROM (SELECT *, string_split(t, ',') AS fs FROM l) l JOIN f USING (file_name)
)
SELECT *,
  CASE WHEN t = '' THEN 'empty' WHEN NOT ok THEN 'rejected'
       WHEN line_no = first_no OR t = '{HEADER_LINE}' THEN 'header'
       WHEN nf > {len(LAYOUT)} THEN 'rejected'
       WHEN date IS NULL OR serial_number IS NULL THEN 'rejected' ELSE 'kept' END AS status,
  CASE WHEN t = '' THEN NULL WHEN NOT ok THEN 'bad_header'
       WHEN line_no = first_no OR t = '{HEADER_LINE}' THEN NULL
       WHEN nf > {len(LAYOUT)} THEN 'too_many_fields'
       WHEN date IS NULL OR serial_number IS NULL THEN 'bad_key' END AS reason
FROM p
"""
INGEST_SNAPSHOT_CSV_SQL = (
    f"SELECT {RECORD}, file_name, line_no FROM ({CLASSIFIED_LINES_SQL}) WHERE status = 'kept'")
CSV_QUARANTINE_SQL = (
    f"SELECT line_id, file_name, line_no, reason FROM ({CLASSIFIED_LINES_SQL}) "
    "WHERE status = 'rejected'")
CSV_FILE_SUMMARY_SQL = f"""
SELECT file_name, max(file_modified) AS file_modified, bool_and(ok) AS header_ok,
       count(*) AS lines, count(*) FILTER (WHERE status = 'empty') AS empty_lines,
       count(*) FILTER (WHERE status = 'header') AS header_lines,
       count(*) FILTER (WHERE status = 'kept') AS kept_rows,
       count(*) FILTER (WHERE status = 'rejected') AS rejected_rows,
       min(date) FILTER (WHERE status = 'kept') AS min_date,
       max(date) FILTER (WHERE status = 'kept') AS max_date
FROM ({CLASSIFIED_LINES_SQL}) GROUP BY file_name
"""
MERGED_ROWS_SQL = f"""
WITH k AS (SELECT * FROM ({CLASSIFIED_LINES_SQL}) WHERE status = 'kept'),
w AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY serial_number, date
                                     ORDER BY file_modified DESC, line_no DESC) AS rn FROM k)
      WHERE rn = 1),
base AS (SELECT DISTINCT * FROM smart_daily s
         WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.serial_number = s.serial_number
                                              AND w.date = s.date))
SELECT {", ".join(LAYOUT)} FROM base UNION ALL SELECT {", ".join(LAYOUT)} FROM w
"""
MERGE_SNAPSHOT_BATCH_SQL = f"SELECT {RECORD} FROM ({MERGED_ROWS_SQL})"
_TEMPERATURE = f"readings[{READING_COLUMNS.index(TEMPERATURE_COLUMN) + 1}]"
REFRESH_FLEET_REPORT_SQL = f"""
WITH m AS (SELECT *, {_TEMPERATURE} AS t FROM ({MERGE_SNAPSHOT_BATCH_SQL})),
i AS (SELECT k.date, count(*) FILTER (WHERE s.date IS NULL) AS new_rows, count(s.date) AS replaced_rows
      FROM (SELECT DISTINCT serial_number, date FROM ({CLASSIFIED_LINES_SQL}) WHERE status = 'kept') k
      LEFT JOIN (SELECT DISTINCT serial_number, date FROM smart_daily) s
        ON s.serial_number = k.serial_number AND s.date = k.date
      GROUP BY k.date)
SELECT m.date, count(*) AS drive_count, count(*) FILTER (WHERE failure = 1) AS failures,
       avg(coalesce(t, {DEFAULT_TEMPERATURE})) AS temp_mean,
       stddev_pop(coalesce(t, {DEFAULT_TEMPERATURE})) AS temp_stddev,
       min(t) AS temp_min, max(t) AS temp_max,
       CAST(sum(CASE WHEN capacity_bytes > 0 THEN capacity_bytes ELSE 0 END) AS DECIMAL(38,0))
         AS capacity_bytes,
       coalesce(any_value(new_rows), 0) AS new_rows,
       coalesce(any_value(replaced_rows), 0) AS replaced_rows
FROM m LEFT JOIN i ON i.date = m.date GROUP BY m.date
"""
