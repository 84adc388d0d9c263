"""Distributed writers for every stored output, in the line formats downstream tools read.

Every writer targets a folder that the caller made fresh for this run (see
``smartfleet.storage``); none of them overwrites or deletes an existing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smartfleet import storage
from smartfleet.functions.items import basket_line


def write_versioned(df: DataFrame, table_dir: str, partition_by: str | None = None) -> str:
    """Write ``df`` as a new committed Parquet version of the table at ``table_dir``."""
    return write_parquet(df, storage.new_version_dir(table_dir), partition_by)


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Write Parquet; a partitioned write is rebalanced on its partition column first, so
    each partition gets few files and a large one is split over several tasks."""
    if partition_by:
        df.hint("rebalance", partition_by).write.mode("errorifexists").partitionBy(
            partition_by).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return path


def write_lines(lines: DataFrame, path: str) -> str:
    """Write a one-column string DataFrame as text lines."""
    lines.write.mode("errorifexists").text(path)
    return path


def write_transactions(baskets: DataFrame, path: str, items_col: str = "items") -> str:
    """Baskets as lines of labels, each label followed by a space (empty basket: empty line)."""
    return write_lines(baskets.select(basket_line(items_col).alias("value")), path)


def itemset_lines(itemsets: DataFrame) -> DataFrame:
    """``A B, <support>`` lines."""
    return itemsets.select(F.concat_ws(", ", F.col("itemset"),
                                       F.col("support").cast("string")).alias("value"))


def write_itemsets(itemsets: DataFrame, path: str) -> str:
    return write_lines(itemset_lines(itemsets), path)


def trend_lines(trend: DataFrame, n: int) -> DataFrame:
    """``[A, B];c0;...;cn;`` lines, the newest offset first."""
    counts = [F.concat(F.col(f"offset_{o}").cast("string"), F.lit(";")) for o in range(n + 1)]
    label = F.concat(F.lit("["), F.array_join(F.split("itemset", " "), ", "), F.lit("]"))
    return trend.select(F.concat(label, F.lit(";"), *counts).alias("value"))


def write_trend(trend: DataFrame, path: str, n: int) -> str:
    return write_lines(trend_lines(trend, n), path)


def write_daily_failures(report: DataFrame, path: str) -> str:
    """Headerless ``date,count`` lines."""
    report.select("date", "failures").write.mode("errorifexists").csv(path, header=False)
    return path


def write_column_profile(profile: DataFrame, path: str) -> str:
    """``<index>,<name>,<count>`` lines in rank order."""
    return write_lines(
        profile.orderBy("rank").select(F.concat_ws(
            ",", F.col("column_index").cast("string"), "column_name",
            F.col("n_values").cast("string")).alias("value")).coalesce(1), path)


def write_report(df: DataFrame, path: str, *order: str) -> str:
    """A small report table as one headed CSV file, sorted by ``order``.

    The rows are moved to one task only after they were computed by many.
    """
    df = df.repartition(1)
    (df.sortWithinPartitions(*order) if order else df).write.mode("errorifexists").csv(path, header=True)
    return path


def write_cohort_csv(rows: DataFrame, path: str, header: bool = False) -> str:
    """A cohort as comma-separated lines in the 95-column layout (empty field = missing)."""
    from smartfleet.sources.tables import in_layout
    in_layout(rows).write.mode("errorifexists").csv(path, header=header, emptyValue="",
                                                   nullValue="", dateFormat="yyyy-MM-dd")
    return path
