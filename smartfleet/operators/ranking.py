"""Positions of rows within a key, in a given order, without sending a hot key to one task.

A window ``row_number()`` over ``partitionBy(key)`` sorts every key in a single task,
which stalls when one key (a bogus serial number, one attribute's values) holds a large
share of the rows. Keys are therefore split by their row count, found by a partial
aggregation:

* ordinary keys (at most ``hot_rows`` rows each) are numbered by a plain window, whose
  groups are bounded by that threshold;
* hot keys (more rows; there are at most ``rows / hot_rows`` of them, so their list is
  small and broadcast) are range-partitioned and sorted on ``(key, order)``, spreading
  each over many partitions. Each row gets its index within its partition, and a small
  per-(partition, key) table of counts turns local indexes into positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smartfleet.storage import checkpoint

_INDEX_BITS = 33  # monotonically_increasing_id: partition id above bit 33, row index below

# A key with more rows than this is numbered across partitions.
HOT_ROWS = 2_000_000


def key_sizes(df: DataFrame, key: str, name: str = "records") -> DataFrame:
    """Rows per key, by partial aggregation."""
    return df.groupBy(key).agg(F.count("*").alias(name))


def ranged_positions(df: DataFrame, key: str, order: list[Column], name: str,
                     partitions: int) -> DataFrame:
    """Positions by range partitioning; suits keys far larger than one task.

    The numbered rows are checkpointed before they are counted: range borders come from a
    sample, so a second evaluation could place rows in other partitions.
    """
    ranged = checkpoint(df.repartitionByRange(partitions, F.col(key), *order)
                        .sortWithinPartitions(F.col(key), *order)
                        .withColumn("_rid", F.monotonically_increasing_id()))
    ranged = ranged.select("*", F.shiftright("_rid", _INDEX_BITS).alias("_pid"),
                           (F.col("_rid") - F.shiftleft(F.shiftright("_rid", _INDEX_BITS),
                                                        _INDEX_BITS)).alias("_idx"))
    per_part = ranged.groupBy("_pid", key).agg(F.count("*").alias("_n"),
                                               F.min("_idx").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy(key).orderBy("_pid")
                              .rowsBetween(Window.unboundedPreceding, -1))
    base = per_part.select("_pid", key,
                           (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_base"))
    return (ranged.join(base, ["_pid", key])
            .withColumn(name, F.col("_idx") + F.col("_base"))
            .drop("_rid", "_pid", "_idx", "_base"))


def _hot_keys(df: DataFrame, key: str, hot_rows: int,
              sizes: DataFrame | None = None) -> DataFrame | None:
    """Keys with more than ``hot_rows`` rows: at most rows / hot_rows, so marked for broadcast."""
    sizes = key_sizes(df, key) if sizes is None else sizes
    count_col = [c for c in sizes.columns if c != key][0]
    hot = sizes.where(F.col(count_col) > hot_rows).select(key)
    return F.broadcast(hot) if hot.count() else None


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def positions(df: DataFrame, key: str, order: list[Column], name: str = "position",
              partitions: int | None = None, hot_rows: int = HOT_ROWS,
              sizes: DataFrame | None = None) -> DataFrame:
    """``df`` with a 0-based ``name`` column: each row's position within its ``key``.

    ``order`` must be a total order up to identical rows (ties between identical rows are
    harmless). ``sizes`` may pass precomputed ``(key, records)`` counts.
    """
    hot = _hot_keys(df, key, hot_rows, sizes)
    position = F.row_number().over(Window.partitionBy(key).orderBy(*order)) - 1
    if hot is None:
        return df.withColumn(name, position)
    cold = df.join(hot, key, "left_anti").withColumn(name, position)
    warm = ranged_positions(df.join(hot, key, "left_semi"), key, order, name,
                            partitions or _partitions(df))
    return cold.unionByName(warm.select(*cold.columns))


def followed(df: DataFrame, key: str, order: list[Column], columns: list[str],
             name: str = "position", hot_rows: int = HOT_ROWS) -> DataFrame:
    """``key``, ``name``, ``columns`` and ``following``: the columns of the key's next row.

    One window gives both the position and the next row; ``following`` is null on a key's
    last row. Only hot keys are joined with themselves, on the unique (key, position).
    """
    hot = _hot_keys(df, key, hot_rows)
    w = Window.partitionBy(key).orderBy(*order)

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.select(key, (F.row_number().over(w) - 1).cast("long").alias(name), *columns,
                           F.lead(F.struct(*columns)).over(w).alias("following"))

    if hot is None:
        return numbered(df)
    ranged = checkpoint(ranged_positions(df.join(hot, key, "left_semi"), key, order, name,
                                         _partitions(df)).select(key, name, *columns))
    after = ranged.select(key, (F.col(name) - 1).alias(name), F.struct(*columns).alias("following"))
    return numbered(df.join(hot, key, "left_anti")).unionByName(
        ranged.join(after, [key, name], "left"))
