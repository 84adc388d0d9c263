"""Streaming jobs over many micro-batches, stopped and resumed, end equal to the batch jobs."""

import os
import tempfile

from pyspark.sql import functions as F

from smartfleet.operators import ingest as I
from smartfleet.operators import stats as S
from smartfleet.sources.tables import read_csv_lines, read_snapshot_table
from smartfleet.streaming import jobs as streaming

from compare import rows_of_spark


def _split(df, folder, name, parts, key):
    """Write ``df`` as ``parts`` Parquet files, rows in a shuffled order."""
    shuffled = df.withColumn("_p", F.abs(F.xxhash64(key)) % parts)
    for p in range(parts):
        shuffled.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(
            f"{folder}/_tmp_{name}_{p}")
        part = [f for f in os.listdir(f"{folder}/_tmp_{name}_{p}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/_tmp_{name}_{p}/{part}", f"{folder}/{name}_{p:03d}.parquet")


def test_snapshot_streams_resume_and_match_batch(spark, data_dir):
    src = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    daily = read_snapshot_table(spark, f"{data_dir}/odd")
    _split(daily, src, "smart_daily", 6, F.concat_ws("|", "serial_number", "date"))
    paths = streaming.StreamPaths(tempfile.mkdtemp(prefix="stream-out-", dir="/tmp"))
    # First run takes only part of the input, the second resumes from the checkpoint.
    streaming.daily_failures_stream(spark, streaming.snapshot_stream(spark, src, 2), paths)
    got = streaming.daily_failures_stream(spark, streaming.snapshot_stream(spark, src, 2), paths)
    assert rows_of_spark(got) == rows_of_spark(S.daily_failures(daily))
    paths = streaming.StreamPaths(tempfile.mkdtemp(prefix="stream-out-", dir="/tmp"))
    got = streaming.fleet_stats_stream(spark, streaming.snapshot_stream(spark, src, 1), paths)
    assert rows_of_spark(got) == rows_of_spark(S.daily_fleet_stats(daily))
    paths = streaming.StreamPaths(tempfile.mkdtemp(prefix="stream-out-", dir="/tmp"))
    got = streaming.failure_cohort_stream(spark, streaming.snapshot_stream(spark, src, 1), paths)
    again = streaming.failure_cohort_stream(spark, streaming.snapshot_stream(spark, src, 1), paths)
    assert got.count() == again.count() == daily.where("failure = 1").count()


def test_csv_stream_with_files_split_across_batches(spark, data_dir):
    src = tempfile.mkdtemp(prefix="stream-csv-", dir="/tmp")
    lines = read_csv_lines(spark, f"{data_dir}/sf0.01")
    _split(lines, src, "smart_csv_lines", 5, F.col("line_id"))
    paths = streaming.StreamPaths(tempfile.mkdtemp(prefix="stream-out-", dir="/tmp"))
    rows, rejects = streaming.csv_ingest_stream(
        spark, streaming.csv_line_stream(spark, src, 1), paths)
    batch = I.classify(lines)
    want_rows = I.kept_records(batch).select("file_name", "line_no")
    assert rows_of_spark(rows.select("file_name", "line_no")) == rows_of_spark(want_rows)
    assert rows_of_spark(rejects) == rows_of_spark(I.quarantine(batch))


def test_csv_stream_resumes_with_files_still_arriving(spark, data_dir):
    staging = tempfile.mkdtemp(prefix="stream-stage-", dir="/tmp")
    src = tempfile.mkdtemp(prefix="stream-land-", dir="/tmp")
    lines = read_csv_lines(spark, f"{data_dir}/odd")
    _split(lines, staging, "smart_csv_lines", 5, F.col("line_id"))
    parts = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    paths = streaming.StreamPaths(tempfile.mkdtemp(prefix="stream-out-", dir="/tmp"))
    for f in parts[:3]:
        os.link(f"{staging}/{f}", f"{src}/{f}")
    streaming.csv_ingest_stream(spark, streaming.csv_line_stream(spark, src, 1), paths)
    for f in parts[3:]:
        os.link(f"{staging}/{f}", f"{src}/{f}")
    rows, rejects = streaming.csv_ingest_stream(
        spark, streaming.csv_line_stream(spark, src, 1), paths)
    batch = I.classify(lines)
    assert rows_of_spark(rows.select("file_name", "line_no", "readings")) == rows_of_spark(
        I.kept_records(batch).select("file_name", "line_no", "readings"))
    assert rows_of_spark(rejects) == rows_of_spark(I.quarantine(batch))


def test_latest_per_drive_stream_ignores_late_older_rows(spark, data_dir):
    from smartfleet.functions.records import as_records
    from smartfleet.operators.history import latest_record
    src = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    daily = read_snapshot_table(spark, f"{data_dir}/odd")
    # Newest days land first, older days after them.
    newest = daily.where("date >= '2023-03-01'")
    older = daily.where("date < '2023-03-01'")
    _split(newest, src, "smart_daily_a", 2, F.col("serial_number"))
    paths = streaming.StreamPaths(tempfile.mkdtemp(prefix="stream-out-", dir="/tmp"))
    streaming.latest_per_drive_stream(spark, streaming.snapshot_stream(spark, src, 1), paths)
    _split(older, src, "smart_daily_b", 3, F.col("serial_number"))
    got = streaming.latest_per_drive_stream(spark, streaming.snapshot_stream(spark, src, 1),
                                            paths)
    assert rows_of_spark(got) == rows_of_spark(as_records(latest_record(daily)))


def test_latest_per_drive_stream_keeps_no_rows_in_its_state(spark, data_dir, tmp_path):
    source = streaming.snapshot_stream(spark, f"{data_dir}/sf0.001")
    got = streaming.latest_per_drive_stream(spark, source, streaming.StreamPaths(str(tmp_path)))
    assert got.count() == got.select("serial_number").distinct().count() > 0
    assert not list(tmp_path.glob("*/state/*"))


def test_csv_files_land_months_apart_with_the_header_last(spark):
    from smartfleet.layout import HEADER_LINE
    src = tempfile.mkdtemp(prefix="stream-late-", dir="/tmp")
    paths = streaming.StreamPaths(tempfile.mkdtemp(prefix="stream-out-", dir="/tmp"))
    landed = [(1, "may.csv", "2023-05-01", 2, HEADER_LINE), (2, "may.csv", "2023-05-01", 3, "2023-05-01,A,M"),
              (3, "april.csv", "2023-04-01", 2, "2023-04-01,B,M"), (4, "april.csv", "2023-04-01", 1, HEADER_LINE)]
    for line_id, name, written, line_no, line in landed:
        one = spark.createDataFrame([(line_id, name, written, line_no, line)],
                                    "line_id bigint, file_name string, t string, line_no int, line string")
        _split(one.selectExpr("line_id", "file_name", "CAST(t AS timestamp) AS file_modified",
                              "line_no", "line"), src, f"smart_csv_lines_{line_id}", 1, F.col("line_id"))
        rows, rejects = streaming.csv_ingest_stream(
            spark, streaming.csv_line_stream(spark, src), paths)
        if line_id == 3:  # the file's header has not come yet
            assert [r.reason for r in rejects.collect()] == ["bad_header"]
    assert sorted(r.serial_number for r in rows.collect()) == ["A", "B"] and rejects.isEmpty()


def test_mining_reads_the_streamed_failure_cohort(spark, data_dir):
    from smartfleet.plans.mining import failed_itemsets
    folder = f"{data_dir}/sf0.01"
    streaming.stream_failure_cohort(spark, folder)
    assert rows_of_spark(streaming.streamed_failure_itemsets(spark, folder)) == rows_of_spark(
        failed_itemsets(spark, folder))


def test_current_rows_stay_right_when_the_log_is_compacted(spark):
    from smartfleet.storage import committed_versions
    from smartfleet.streaming.keyed_table import batch_writer, read_latest
    path = tempfile.mkdtemp(prefix="keyed-", dir="/tmp") + "/log"
    write, expected = batch_writer(path), {}
    for batch_id in range(7):
        rows = {batch_id % 3: batch_id, 10 + batch_id: batch_id}
        write(spark.createDataFrame(list(rows.items()), "k long, v long"), batch_id)
        if batch_id == 4:  # a batch replayed after a failure
            write(spark.createDataFrame(list(rows.items()), "k long, v long"), batch_id)
        expected |= rows
        found = read_latest(spark, path, ["k"], compact_after=3).collect()
        assert sorted((r.k, r.v) for r in found) == sorted(expected.items())
    assert len(committed_versions(spark, f"{path}_compacted")) == 2
