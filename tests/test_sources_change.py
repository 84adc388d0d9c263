"""Stored and streamed results follow their source: similar paths, new rows, late files."""

import datetime

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from smartfleet import storage
from smartfleet.functions.csv_fields import parsed_struct, split_fields
from smartfleet.functions.records import as_records
from smartfleet.layout import HEADER_LINE
from smartfleet.plans.cohorts import failure_records, prepare_cohorts, store_cohorts
from smartfleet.plans.drives import drive_latest_record
from smartfleet.plans.ingest import (
    csv_quarantine, ingest_snapshot_csv, merge_snapshot_batch, merged_home, refresh_fleet_report)
from smartfleet.plans.stats import column_profile, daily_fleet_stats, failure_report
from smartfleet.sources import snapshot_store
from smartfleet.sources.tables import read_snapshot_table
from smartfleet.streaming import jobs
from smartfleet.streaming.csv_landing import landed_rejects


def test_similar_paths_have_stores_of_their_own(spark):
    assert storage.store_dir(spark, "t", "/x/fleet_1") != storage.store_dir(spark, "t", "/x_fleet/1")


def test_stored_cohort_follows_its_source(spark, data_dir, tmp_path):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/smart_daily.parquet")
    failed = rows.where("failure = 1")
    rows.where("failure = 0").limit(50).union(failed.limit(3)).write.parquet(
        f"{tmp_path}/smart_daily.parquet")

    def count():
        return prepare_cohorts(spark, str(tmp_path)).where("cohort = 'failed'").count()
    assert count() == count() == 3
    failed.limit(2).write.mode("append").parquet(f"{tmp_path}/smart_daily.parquet")
    assert count() == 5


def test_a_number_followed_by_a_carriage_return_is_null(spark):
    line = spark.createDataFrame([("2023-04-01,S1,M,30\r,1" + ",7" * 90,)], "line string")
    parsed = line.select(split_fields(F.col("line")).alias("_fields")).select(
        parsed_struct().alias("r")).first().r
    assert (parsed.capacity_bytes, parsed.failure, parsed.readings[0]) == (None, 1, 7)


def test_stream_resumes_and_keeps_files_that_land_months_late(spark, data_dir, tmp_path):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/smart_csv_lines.parquet")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first = F.col("file_name") == names[-1]
    old = lines.where(~first).withColumn("file_modified",
                                         F.col("file_modified") - F.expr("interval 90 days"))
    table = f"{tmp_path}/smart_csv_lines.parquet"
    lines.where(first).write.parquet(table)
    before = jobs.stream_csv_ingest(spark, str(tmp_path)).count()
    old.write.mode("append").parquet(table)
    rows = jobs.stream_csv_ingest(spark, str(tmp_path))
    expected = ingest_snapshot_csv(spark, str(tmp_path))
    assert 0 <= before < rows.count()
    assert rows.exceptAll(expected.select(*rows.columns)).count() == 0
    assert rows.count() == expected.count()
    landing = jobs.source_paths(spark, "stream_csv_ingest", str(tmp_path), "smart_csv_lines")
    stored = rows_of_spark(landed_rejects(spark, landing.sink("landing")))
    assert stored and stored == rows_of_spark(csv_quarantine(spark, str(tmp_path)))


@pytest.fixture
def fleet(spark, data_dir, tmp_path):
    """A small copy of the tables whose files can be added to and written anew."""
    for name in ("smart_daily", "smart_csv_lines"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(
            f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def add_file(spark, fleet, day, capacity):
    """One more incoming file, made up for the test, with a row for a new drive."""
    name, written = f"{day}_late.csv", "2023-05-01 00:00:00"
    lines = [(10**9, name, written, 1, HEADER_LINE),
             (10**9 + 1, name, written, 2, f"{day},NEWDRIVE1,M,{capacity},0")]
    (spark.createDataFrame(lines, "line_id long, file_name string, t string, line_no int, line string")
     .selectExpr("line_id", "file_name", "CAST(t AS timestamp) AS file_modified", "line_no", "line")
     .write.mode("append").parquet(f"{fleet}/smart_csv_lines.parquet"))


def test_one_new_file_rewrites_only_its_day(spark, fleet):
    failed, _ = store_cohorts(spark, read_snapshot_table(spark, fleet), fleet)
    report = {r.date: r for r in refresh_fleet_report(spark, fleet).collect()}
    home = merged_home(spark, fleet)
    before = [snapshot_store.current_paths(spark, f"{home}/{t}")
              for t in ("snapshot_table", "fleet_report")]
    add_file(spark, fleet, "2023-02-10", 5)
    after = {r.date: r for r in refresh_fleet_report(spark, fleet).collect()}
    assert merged_home(spark, fleet) == home
    for table, paths in zip(("snapshot_table", "fleet_report"), before):
        current = snapshot_store.current_paths(spark, f"{home}/{table}")
        assert {d for d in current if current[d] != paths.get(d)} == {"2023-02-10"}, table
    day = datetime.date(2023, 2, 10)
    assert after[day].drive_count == report[day].drive_count + 1 and after[day].new_rows == 1
    assert {d: r for d, r in after.items() if d != day} == {
        d: r for d, r in report.items() if d != day}
    assert store_cohorts(spark, read_snapshot_table(spark, fleet), fleet)[0] == failed


def test_a_merge_stopped_before_its_commit_changes_nothing(spark, fleet, monkeypatch):
    before = rows_of_spark(merge_snapshot_batch(spark, fleet))
    add_file(spark, fleet, "2023-02-10", 5)

    def stop(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched:
        patched.setattr(snapshot_store, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_snapshot_batch(spark, fleet)
    table = f"{merged_home(spark, fleet)}/snapshot_table"
    assert rows_of_spark(as_records(snapshot_store.read_current(spark, table))) == before
    assert len(rows_of_spark(merge_snapshot_batch(spark, fleet))) == len(before) + 1


def test_removed_incoming_files_leave_no_trace(spark, fleet):
    whole = rows_of_spark(merge_snapshot_batch(spark, fleet))
    lines = spark.read.parquet(f"{fleet}/smart_csv_lines.parquet")
    kept = spark.createDataFrame(lines.limit(0).collect(), lines.schema)
    kept.write.mode("overwrite").parquet(f"{fleet}/smart_csv_lines.parquet")
    assert rows_of_spark(merge_snapshot_batch(spark, fleet)) == rows_of_spark(
        as_records(read_snapshot_table(spark, fleet).distinct()))
    assert len(whole) > 0


def test_streams_read_a_rewritten_table_anew(spark, fleet):
    streams = {
        jobs.stream_daily_failures: failure_report, jobs.stream_fleet_stats: daily_fleet_stats,
        jobs.stream_failure_cohort: failure_records, jobs.stream_column_profile: column_profile,
        jobs.stream_latest_per_drive: drive_latest_record, jobs.stream_csv_ingest: ingest_snapshot_csv}
    for stream in streams:
        stream(spark, fleet)
    for name in ("smart_daily", "smart_csv_lines"):
        table = f"{fleet}/{name}.parquet"
        rows = spark.read.parquet(table)
        spark.createDataFrame(rows.collect(), rows.schema).write.mode("overwrite").parquet(table)
    for stream, batch in streams.items():
        found = stream(spark, fleet)
        assert rows_of_spark(found) == rows_of_spark(batch(spark, fleet).select(*found.columns))
