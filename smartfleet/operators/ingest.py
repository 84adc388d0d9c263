"""Classifying incoming CSV lines: kept snapshot rows, headers, empty lines and rejects.

A file is the lines sharing ``file_name``, ordered by ``line_no``. It is valid when its
first line (one trailing carriage return dropped) is exactly the layout header. In a
valid file the first line, empty lines and repeated headers are skipped; other lines are
split and parsed, rejected with ``too_many_fields`` beyond 95 fields or ``bad_key`` when
date or serial number do not parse, and kept otherwise. Every non-empty line of an
invalid file is rejected with ``bad_header``.

The per-file header check is an aggregation (``min_by`` line over line number, partial
per map task) joined back on the file name; no file is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smartfleet.functions.csv_fields import FIELD_COUNT, parsed_struct, split_fields, strip_cr
from smartfleet.functions.records import from_records
from smartfleet.functions.sql import ident, named_struct, text
from smartfleet.layout import HEADER_LINE

KEPT, EMPTY, HEADER, REJECTED = "kept", "empty", "header", "rejected"
RECORD_FIELDS = ("date", "serial_number", "model", "capacity_bytes", "failure", "readings")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Each line's place and parsed record, without its text, judged on its own.

    ``content`` is ``empty``, ``header``, ``row`` or the reason why it cannot be a row. No
    other line is looked at, so arriving lines can be parsed as they land.
    """
    content = (f"CASE WHEN _text = '' THEN '{EMPTY}' WHEN _text = {text(HEADER_LINE)} THEN '{HEADER}' "
               f"WHEN size(_fields) > {FIELD_COUNT} THEN 'too_many_fields' "
               "WHEN _p.date IS NULL OR _p.serial_number IS NULL THEN 'bad_key' ELSE 'row' END")
    staged = lines.select("*", strip_cr("line").alias("_text"))
    staged = staged.select("*", split_fields(F.col("_text")).alias("_fields"))
    staged = staged.select("*", parsed_struct("_fields").alias("_p"))
    return staged.selectExpr(*[ident(c) for c in lines.columns if c != "line"],
                             *[f"_p.{c}" for c in RECORD_FIELDS],
                             f"_text = {text(HEADER_LINE)} AS is_header", f"{content} AS content")


def file_headers(parsed: DataFrame) -> DataFrame:
    """Per file: its first line number, whether that line is the header, its time stamp."""
    return parsed.groupBy("file_name").agg(
        F.min("line_no").alias("first_line_no"),
        F.min_by("is_header", "line_no").alias("header_ok"),
        F.max("file_modified").alias("file_modified"))


def line_status() -> Column:
    """Of a parsed line and its file's ``header_ok``: whether it is kept, or why not."""
    return F.expr(f"""CASE WHEN content = '{EMPTY}' THEN '{EMPTY}'
        WHEN NOT header_ok THEN '{REJECTED}' WHEN content = '{HEADER}' THEN '{HEADER}'
        WHEN content = 'row' THEN '{KEPT}' ELSE '{REJECTED}' END""")


def reject_reason() -> Column:
    """Of a parsed line and its file's ``header_ok``: why it is rejected, null if it is not."""
    return F.expr(f"""CASE WHEN content = '{EMPTY}' THEN NULL WHEN NOT header_ok THEN 'bad_header'
        WHEN content NOT IN ('{HEADER}', 'row') THEN content END""")


def classify_parsed(parsed: DataFrame) -> DataFrame:
    """Parsed lines with ``status`` and ``reason``, by their file's header verdict."""
    known = parsed.drop("file_modified").join(file_headers(parsed), "file_name")
    return known.select("*", line_status().alias("status"), reject_reason().alias("reason")).drop(
        "content", "is_header")


def classify(lines: DataFrame) -> DataFrame:
    return classify_parsed(parsed_lines(lines))


def kept_records(classified: DataFrame) -> DataFrame:
    """Kept lines as records (key columns and ``readings``) with file, line and file time."""
    return classified.where(F.col("status") == KEPT).select(
        *RECORD_FIELDS, "file_name", "line_no", "file_modified")


def kept_rows(classified: DataFrame) -> DataFrame:
    """Kept lines as wide snapshot rows with their file name, line number and file time."""
    return from_records(kept_records(classified), "file_name", "line_no", "file_modified")


def quarantine(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == REJECTED).select(
        "line_id", "file_name", "line_no", "reason")


def file_summary(classified: DataFrame) -> DataFrame:
    s = F.col("status")
    kept = s == KEPT
    return classified.groupBy("file_name").agg(
        F.max("file_modified").alias("file_modified"),
        F.bool_and("header_ok").alias("header_ok"),
        F.count("*").alias("lines"),
        F.count_if(s == EMPTY).alias("empty_lines"),
        F.count_if(s == HEADER).alias("header_lines"),
        F.count_if(kept).alias("kept_rows"),
        F.count_if(s == REJECTED).alias("rejected_rows"),
        F.min(F.when(kept, F.col("date"))).alias("min_date"),
        F.max(F.when(kept, F.col("date"))).alias("max_date"))


def newest_per_key(records: DataFrame) -> DataFrame:
    """One record per (serial_number, date): the one from the latest file, then larger line.

    ``records`` are kept records (see ``kept_records``). A maximum over an ordered struct
    is a partial aggregate, so a key repeated in many files costs one partial row per task.
    """
    order = F.expr(named_struct(["file_modified", "line_no", "model", "capacity_bytes",
                                 "failure", "readings"]))
    best = records.groupBy("serial_number", "date").agg(F.max(order).alias("_w"))
    return best.select("date", "serial_number", "_w.model", "_w.capacity_bytes",
                       "_w.failure", "_w.readings")
