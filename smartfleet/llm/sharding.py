"""Dividing documents into shards of nearly equal size, equal texts together.

Texts are ordered by hash and counted in ``2 ** GROUP_BITS`` ranges of it, so equal texts
share a range. The ranges are the groups that stay whole: a fixed number at any scale, few
enough for the driver. The least capacity with which the shards can take all groups in order
is found by binary search, each try filling one shard after another, and the order is cut
there. A range larger than a fair share, such as one very frequent text, fills a shard alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smartfleet.llm.tables import read_documents
from smartfleet.storage import checkpoint

SHARDS = 40
GROUP_BITS = 17
ROW_BYTES = 16
CELL_ROWS = 1_000_000


def _shards_needed(sums: np.ndarray, start: int, capacity: int) -> int:
    """Shards that hold the groups from ``start`` on, each filled as far as it goes."""
    needed = 0
    while start < len(sums) - 1:
        start = int(np.searchsorted(sums, sums[start] + capacity, "right")) - 1
        needed += 1
    return needed


def least_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest capacity with which ``shards`` contiguous runs cover all groups."""
    sums = np.concatenate([[0], np.cumsum(sizes)])
    low = max(int(sizes.max(initial=0)), -(-int(sums[-1]) // shards))
    high = int(sums[-1])
    while low < high:
        middle = (low + high) // 2
        if _shards_needed(sums, 0, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def assign(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Each group's shard: large groups alone, the others in order, none above the capacity.

    Within the least capacity a shard is closed where it is nearest to an equal share of what
    is left, so that the last ones are not left empty.
    """
    result = np.zeros(len(sizes), np.int64)
    by_size = np.argsort(-sizes, kind="stable")
    left, alone = int(sizes.sum()), 0
    while alone < min(shards - 1, len(sizes)) and (
            sizes[by_size[alone]] * (shards - alone) > left):
        result[by_size[alone]] = alone
        left -= int(sizes[by_size[alone]])
        alone += 1
    rest = np.sort(by_size[alone:])
    sums = np.concatenate([[0], np.cumsum(sizes[rest])])
    capacity = least_capacity(sizes[rest], shards - alone)
    start = 0
    for shard in range(alone, shards):
        after = shards - shard - 1
        limit = int(np.searchsorted(sums, sums[start] + capacity, "right")) - 1
        share = sums[start] + (sums[-1] - sums[start]) / (after + 1)
        end = int(np.searchsorted(sums, share))
        if end > start + 1 and share - sums[end - 1] < sums[min(end, len(rest))] - share:
            end -= 1
        end = min(limit, end)
        if _shards_needed(sums, end, capacity) > after:
            end = limit
        result[rest[start:end]] = shard
        start = end
    return result


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``size`` is the text's
    bytes plus ``ROW_BYTES``; a null text counts as empty. ``slot`` numbers a shard's rows
    from 0 by a hash of their id, without gaps. An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = checkpoint(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(ROW_BYTES).cast("long"))
        .alias("size"), F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).cast("int").alias("group")))
    groups = (rows.groupBy("group").agg(F.sum("size").alias("size"),
                                        F.count(F.lit(1)).alias("rows"))
              .orderBy("group").toPandas())
    groups["shard"] = assign(groups["size"].to_numpy(np.int64), shards)
    shard_of = F.broadcast(spark.createDataFrame(
        list(zip(groups["group"].tolist(), groups["shard"].tolist())), "group int, shard int"))
    # a shard is numbered in cells, so no task sorts more than a part of it
    cells = max(64, int(groups["rows"].sum()) // (shards * CELL_ROWS))
    placed = rows.join(shard_of, "group").withColumn(
        "cell", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(cells)).cast("int"))
    counts = placed.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(
        Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "cell",
                           F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    in_cell = Window.partitionBy("shard", "cell").orderBy("doc_id")
    return placed.join(F.broadcast(firsts), ["shard", "cell"]).select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("first") + F.row_number().over(in_cell) - 1).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each row of ``documents`` lies in 40 shards of nearly equal bytes."""
    return shard_documents(read_documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
