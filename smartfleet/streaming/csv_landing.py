"""Incoming CSV lines judged as they land: typed rows and rejects, each line once.

Whether a file's lines count depends on its first line, the header. Each micro-batch parses
only its own lines and judges them by the headers seen so far, which are kept as a small table
of files. Should a file's first line come after others and change the verdict, the file's
earlier lines are judged once more and stored again with that batch; the earlier copies no
longer count. A batch that is repeated after a stop is stored as a new version of itself, so
it replaces what the stopped run may have left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet import storage
from smartfleet.operators import ingest as I
from smartfleet.sources.writers import write_versioned


def _batches(spark: SparkSession, table: str, before: int | None = None) -> list[str]:
    """The stored version of each batch, oldest batch first."""
    names = [n for n in storage.children(spark, table) if n.startswith("batch=")]
    numbers = sorted(int(n[6:]) for n in names)
    found = [storage.latest_version(spark, f"{table}/batch={n}") for n in numbers
             if before is None or n < before]
    return [path for path in found if path]


def _lines(spark: SparkSession, root: str, files: DataFrame, before: int | None = None) -> DataFrame:
    """Stored lines that still count, with their ``status``."""
    lines = (spark.read.option("basePath", f"{root}/lines")
             .parquet(*_batches(spark, f"{root}/lines", before)))
    return (lines.join(files.select("file_name", "since"), "file_name")
            .where(F.col("batch") >= F.col("since")).drop("batch", "v", "since"))


def _files(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    stored = _batches(spark, f"{root}/files", before)
    return spark.read.parquet(stored[-1]) if stored else None


def landing_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that judges and stores the lines of each batch."""
    def land(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        parsed = storage.checkpoint(I.parsed_lines(batch))
        files = I.file_headers(parsed).withColumn("since", F.lit(0))
        known = _files(spark, root, number)
        if known is not None:
            both = known.select("*", F.col("header_ok").alias("was_ok")).unionByName(
                files, allowMissingColumns=True)
            files = storage.checkpoint(both.groupBy("file_name").agg(
                F.min("first_line_no").alias("first_line_no"),
                F.min_by("header_ok", "first_line_no").alias("header_ok"),
                F.max("file_modified").alias("file_modified"),
                F.max("since").alias("since"), F.max("was_ok").alias("was_ok")))
            turned = files.where("was_ok != header_ok")
            if not turned.isEmpty():
                earlier = _lines(spark, root, known, number).join(turned.select("file_name"),
                                                                  "file_name", "left_semi")
                parsed = parsed.unionByName(earlier.select(*parsed.columns))
                files = files.withColumn("since", F.expr(
                    f"if(was_ok != header_ok, {number}, since)"))
            files = files.drop("was_ok")
        judged = parsed.join(files.select("file_name", "header_ok"), "file_name")
        write_versioned(judged.select(*parsed.columns, I.line_status().alias("status")),
                        f"{root}/lines/batch={number}", "status")
        write_versioned(files, f"{root}/files/batch={number}")
    return land


def landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of all files with a valid header, read from their own part of the table."""
    return _lines(spark, root, _files(spark, root)).where(F.col("status") == I.KEPT).select(
        *I.RECORD_FIELDS, "file_name", "line_no")


def landed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines with the reason."""
    files = _files(spark, root)
    rejects = _lines(spark, root, files).where(F.col("status") == I.REJECTED)
    return (rejects.join(files.select("file_name", "header_ok"), "file_name")
            .select("line_id", "file_name", "line_no", I.reject_reason().alias("reason")))
