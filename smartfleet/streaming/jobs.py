"""Structured Streaming jobs over arriving snapshot rows and CSV lines.

Every job reads its table as a file stream, keeps its state in a checkpoint folder and
writes to a sink that counts each input row once across retries and restarts: the
Parquet file sink for appended rows, a batch-tagged log for updated aggregates. Run
with ``availableNow`` they process what has landed and stop; started again on the same
folders they resume from the checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from smartfleet import storage
from smartfleet.functions.records import as_records, from_records, unpack
from smartfleet.layout import snapshot_schema
from smartfleet.operators import ingest as I
from smartfleet.operators import stats as S
from smartfleet.operators.history import newest_per_drive
from smartfleet.operators.itemsets import frequent_itemsets
from smartfleet.plans.mining import MIN_SUPPORT, failed_baskets
from smartfleet.sources.tables import CSV_LINES, SNAPSHOTS, in_layout, table_path
from smartfleet.streaming.csv_landing import landed_rejects, landed_rows, landing_writer
from smartfleet.streaming.keyed_table import batch_writer, read_latest

CSV_LINES_SCHEMA = ("line_id bigint, file_name string, file_modified timestamp, "
                    "line_no int, line string")


@dataclass
class StreamPaths:
    """Where one streaming job keeps its checkpoint and its output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def sink(self, name: str = "out") -> str:
        return f"{self.root}/{name}"

    def checkpoint_of(self, name: str) -> str:
        return f"{self.root}/checkpoint_{name}"


def source_paths(spark: SparkSession, job: str, folder: str,
                 table: str = SNAPSHOTS) -> StreamPaths:
    """Where a job over a table goes on where it stopped, as long as files are only added.

    A table that was written anew is read anew, into a home of its own, since the rows of its
    former files would stay in the job's state.
    """
    path = table_path(folder, table)
    within = (path, "*") if storage.is_folder(spark, path) else (folder, f"{table}*.parquet")
    return StreamPaths(storage.growing_dir(spark, storage.stream_dir(spark, job, folder), *within))


def _landing(spark: SparkSession, reader: DataStreamReader, folder: str,
             table: str) -> DataFrame:
    """Files of a table as they land: in its own folder, or as ``<table>*.parquet``."""
    path = table_path(folder, table)
    if storage.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(folder)


def snapshot_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None,
                    table: str = SNAPSHOTS) -> DataFrame:
    """Snapshot rows as they land in the table's folder or as ``<table>*.parquet``."""
    reader = spark.readStream.schema(snapshot_schema())
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return in_layout(_landing(spark, reader, folder, table))


def csv_line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None,
                    table: str = CSV_LINES) -> DataFrame:
    reader = spark.readStream.schema(CSV_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _landing(spark, reader, folder, table)


def run(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _update_to_log(agg: DataFrame, paths: StreamPaths, name: str = "out") -> StreamingQuery:
    return (agg.writeStream.outputMode("update")
            .option("checkpointLocation", paths.checkpoint_of(name))
            .foreachBatch(batch_writer(paths.sink(name)))
            .trigger(availableNow=True).start())


def _append_to_files(rows: DataFrame, paths: StreamPaths, name: str = "out") -> StreamingQuery:
    return (rows.writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", paths.checkpoint_of(name))
            .trigger(availableNow=True).start(paths.sink(name)))


# -- daily failures --------------------------------------------------------------------

def daily_failures_stream(spark: SparkSession, source: DataFrame,
                          paths: StreamPaths) -> DataFrame:
    """Keep per-day failure counts current; a late row updates its own date."""
    run(_update_to_log(S.daily_failures(source), paths))
    return read_latest(spark, paths.sink(), ["date"]).select("date", "failures")


def stream_daily_failures(spark: SparkSession, folder: str) -> DataFrame:
    return daily_failures_stream(spark, snapshot_stream(spark, folder),
                                 source_paths(spark, "stream_daily_failures", folder))


# -- daily fleet statistics ------------------------------------------------------------

def fleet_stats_stream(spark: SparkSession, source: DataFrame, paths: StreamPaths) -> DataFrame:
    run(_update_to_log(S.daily_fleet_stats(source), paths))
    return read_latest(spark, paths.sink(), ["date"]).select(
        "date", "temp_mean", "temp_stddev", "temp_min", "temp_max", "drive_count",
        "capacity_bytes")


def stream_fleet_stats(spark: SparkSession, folder: str) -> DataFrame:
    return fleet_stats_stream(spark, snapshot_stream(spark, folder),
                              source_paths(spark, "stream_fleet_stats", folder))


# -- failure cohort --------------------------------------------------------------------

def failure_cohort_stream(spark: SparkSession, source: DataFrame,
                          paths: StreamPaths) -> DataFrame:
    """Append each arriving failure row to the stored failed cohort, exactly once."""
    run(_append_to_files(as_records(source.where(F.col("failure") == 1)), paths))
    return spark.read.parquet(paths.sink())


def stream_failure_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return failure_cohort_stream(spark, snapshot_stream(spark, folder),
                                 source_paths(spark, "stream_failure_cohort", folder))


def streamed_failure_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent itemsets of the failure cohort as the stream over ``folder`` has stored it."""
    stored = spark.read.parquet(source_paths(spark, "stream_failure_cohort", folder).sink())
    return frequent_itemsets(failed_baskets(from_records(stored)), MIN_SUPPORT)


# -- latest record per drive -----------------------------------------------------------

def latest_per_drive_stream(spark: SparkSession, source: DataFrame,
                            paths: StreamPaths) -> DataFrame:
    """Upsert each drive's newest row; a late row wins only if it is newer in row order.

    A batch is reduced to its drives' newest rows before it is stored. The largest stored row
    of a drive is its current one, so no rows are kept in the stream's own state.
    """
    write = batch_writer(paths.sink("newest"))
    run(source.writeStream.option("checkpointLocation", paths.checkpoint_of("newest"))
        .foreachBatch(lambda batch, batch_id: write(newest_per_drive(batch), batch_id))
        .trigger(availableNow=True).start())
    current = read_latest(spark, paths.sink("newest"), ["serial_number"], largest=True)
    return as_records(unpack(current, "r", kept=("serial_number",)))


def stream_latest_per_drive(spark: SparkSession, folder: str) -> DataFrame:
    return latest_per_drive_stream(spark, snapshot_stream(spark, folder),
                                   source_paths(spark, "stream_latest_per_drive", folder))


# -- column profile --------------------------------------------------------------------

def column_profile_stream(spark: SparkSession, source: DataFrame,
                          paths: StreamPaths) -> DataFrame:
    """Running fill counts of all 95 columns; ranked when read."""
    counts = source.agg(S.per_column({"n_values": "count({c})"}).alias("counts"))
    run(_update_to_log(counts, paths))
    return S.rank_columns(read_latest(spark, paths.sink(), []).select(F.inline("counts")))


def stream_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile_stream(spark, snapshot_stream(spark, folder),
                                 source_paths(spark, "stream_column_profile", folder))


# -- CSV ingest ------------------------------------------------------------------------

def csv_ingest_stream(spark: SparkSession, lines: DataFrame,
                      paths: StreamPaths) -> tuple[DataFrame, DataFrame]:
    """Parse arriving lines into a landing table; returns ``(typed rows, quarantine)``.

    Every line is parsed and judged once, when it lands, so a run reads only new files, one
    large file spreads over many tasks, and files may land in any order, months apart.
    """
    run(lines.writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(landing_writer(paths.sink("landing"))).trigger(availableNow=True).start())
    return (landed_rows(spark, paths.sink("landing")), landed_rejects(spark, paths.sink("landing")))


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = csv_ingest_stream(spark, csv_line_stream(spark, folder),
                                source_paths(spark, "stream_csv_ingest", folder, CSV_LINES))
    return rows
