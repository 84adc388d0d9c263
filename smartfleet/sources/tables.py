"""Reading the stored tables: snapshots, incoming CSV lines and transaction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet.functions.sql import ident
from smartfleet.layout import LAYOUT, SNAPSHOTS, snapshot_schema

CSV_LINES = "smart_csv_lines"
BASKET_LINES = "basket_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_snapshot_table(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded daily snapshots (one row per drive per day as delivered), 95 columns."""
    return in_layout(spark.read.parquet(table_path(folder, SNAPSHOTS)))


def in_layout(df: DataFrame) -> DataFrame:
    """``df`` with exactly the layout columns, in layout order."""
    if df.columns == list(LAYOUT):
        return df
    cols = ", ".join(ident(c) for c in LAYOUT)
    return df.select(F.expr(f"struct({cols})").alias("_l")).select("_l.*")


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming CSV files as one row per text line with file name, time and line number."""
    return spark.read.parquet(table_path(folder, CSV_LINES))


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """The text lines of a folder of CSV files, in the shape of ``read_csv_lines``.

    Large files are read in parts by several tasks, so ``line_no`` is not a number but a
    pair that orders a file's lines: where the part begins, and the line's place in it.
    """
    line_id = F.monotonically_increasing_id()
    return spark.read.text(path).select(
        line_id.alias("line_id"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        F.struct(F.col("_metadata.file_block_start").alias("part"), line_id.alias("line"))
        .alias("line_no"), F.col("value").alias("line"))


def read_basket_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transaction files as one row per basket line."""
    return spark.read.parquet(table_path(folder, BASKET_LINES))


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan a folder of headed daily CSV files in the 95-column layout.

    The header of each file is checked against the layout (a reordered header fails the
    read); fields that do not parse become null; short rows are padded with nulls. The
    source file name is kept as ``file_name``.
    """
    return (spark.read.schema(snapshot_schema())
            .option("header", True).option("enforceSchema", False)
            .option("mode", "PERMISSIVE").option("dateFormat", "yyyy-MM-dd")
            .csv(path)
            .withColumn("file_name", F.col("_metadata.file_name")))


def read_cohort_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Scan a stored cohort in the 95-column CSV layout, with or without a header."""
    return (spark.read.schema(snapshot_schema()).option("header", header)
            .option("enforceSchema", not header).option("mode", "PERMISSIVE")
            .csv(path))


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read a transaction file, one space-separated basket per line, as ``items``."""
    from smartfleet.functions.items import parse_basket_line
    return spark.read.text(path).select(parse_basket_line("value").alias("items"))
