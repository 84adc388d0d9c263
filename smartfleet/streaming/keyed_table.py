"""A result table kept current by a streaming aggregation in update mode.

Each micro-batch appends its updated rows tagged with the batch id (``foreachBatch``).
A key's current value is its row from the newest batch. A batch that is replayed after
a failure appends the same rows with the same id again, which reading folds away, and a
write that fails before its job commit leaves no visible files, so every batch counts
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet.sources.writers import write_versioned
from smartfleet.storage import latest_version

BATCH = "_batch"
COMPACT_AFTER = 50


def batch_writer(path: str):
    """A ``foreachBatch`` function appending each batch's rows to ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return write


def _largest(log: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's largest row, with the id of the key's newest batch."""
    values = [c for c in log.columns if c not in keys and c != BATCH]
    return (log.groupBy(*keys).agg(F.max(BATCH).alias(BATCH), F.max(F.struct(*values)).alias("_v"))
            .select(*keys, BATCH, "_v.*"))


def _newest(log: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row of the newest batch, with that batch's id."""
    values = [c for c in log.columns if c not in keys and c != BATCH]
    used = [F.col(k) for k in keys] or [F.lit(0).alias("_k")]
    newest = log.groupBy(*used).agg(F.max(F.struct(BATCH, *values)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in (BATCH, *values)])


def _last_batch(rows: DataFrame) -> int:
    last = rows.agg(F.max(BATCH)).first()[0]
    return -1 if last is None else last


def read_latest(spark: SparkSession, path: str, keys: list[str],
                compact_after: int = COMPACT_AFTER, largest: bool = False) -> DataFrame:
    """The current row of every key: the one written by the newest batch, or its ``largest``.

    Once ``compact_after`` batches have come since the last time, the current rows are stored
    as a new version beside the log. Reading starts from there and skips older batches.
    """
    log, compacted = spark.read.parquet(path), f"{path}_compacted"
    stored = latest_version(spark, compacted)
    last = -1
    if stored:
        base = spark.read.parquet(stored)
        last = _last_batch(base)
        log = base.unionByName(log.where(F.col(BATCH) > last))
    newest = (_largest if largest else _newest)(log, keys)
    if _last_batch(log) - last >= compact_after:
        newest = spark.read.parquet(write_versioned(newest, compacted))
    return newest.drop(BATCH)
