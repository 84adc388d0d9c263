"""Token totals, quantiles and truncated totals for every context limit, from one histogram.

Documents are counted by their encoded length, which is exact and small: it has one row per
distinct length. Sums over the longer lengths then say, for any context limit, how many
documents exceed it and how many tokens remain when each document is cut there.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smartfleet.llm.tables import read_documents
from smartfleet.llm.tokens import ID_BYTES, part_encoder, tokenizer_definition
from smartfleet.storage import checkpoint

BLOCK = 1024


def document_lengths(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, n_tokens`` of every whole text; a null or empty text has 0 tokens."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = part_encoder(definition.value)
        for batch in batches:
            lengths = [len(ids) // ID_BYTES
                       for ids in encoder.encode(s.as_py() for s in batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(count, "doc_id long, n_tokens long"))


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens`` with what holds for a context limit of that length.

    - ``documents``: documents of exactly this length
    - ``documents_up_to``, ``share_up_to``: those no longer than it; the share makes the
      smallest length with ``share_up_to >= q`` the q-quantile
    - ``documents_longer``, ``tokens_longer``: those that exceed it, and their tokens
    - ``tokens_kept``: tokens left when every document is cut to at most this many

    Sums run within blocks of neighbouring lengths and then over the blocks' totals, so no
    task sees more than ``BLOCK`` lengths or one row per block. Rows with a null length are
    not counted; an empty table gives no rows.
    """
    counts = checkpoint(  # used twice below, while encoding all texts is the costly part
        lengths.where(F.col("n_tokens").isNotNull()).groupBy("n_tokens")
        .agg(F.count(F.lit(1)).alias("documents"))
        .withColumn("tokens", F.col("documents") * F.col("n_tokens"))
        .withColumn("block", F.expr(f"n_tokens div {BLOCK}")))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (counts.groupBy("block").agg(F.sum("documents").alias("d"),
                                          F.sum("tokens").alias("t"))
              .select("block", F.sum("d").over(everything).alias("all_documents"),
                      F.sum("t").over(everything).alias("all_tokens"),
                      F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
                      F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens")))
    longer = (Window.partitionBy("block").orderBy(F.desc("n_tokens"))
              .rowsBetween(Window.unboundedPreceding, -1))
    sums = counts.join(blocks, "block").select(
        "n_tokens", "documents", "all_documents", "all_tokens",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0))
         + F.col("later_documents")).alias("documents_longer"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0))
         + F.col("later_tokens")).alias("tokens_longer"))
    up_to = F.col("all_documents") - F.col("documents_longer")
    return sums.select(
        "n_tokens", "documents", up_to.alias("documents_up_to"),
        (up_to / F.col("all_documents")).alias("share_up_to"),
        "documents_longer", "tokens_longer",
        (F.col("all_tokens") - F.col("tokens_longer")
         + F.col("n_tokens") * F.col("documents_longer")).alias("tokens_kept"))


def totals_at(histogram: DataFrame, limit: int) -> DataFrame:
    """One row for any context limit: documents cut by it and tokens left under it."""
    n, d = F.col("n_tokens"), F.col("documents")
    return histogram.agg(
        F.coalesce(F.sum(F.when(n > limit, d)), F.lit(0)).alias("documents_longer"),
        F.coalesce(F.sum(d * F.least(n, F.lit(limit))), F.lit(0)).alias("tokens_kept"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """The length histogram with its sums over all ``documents``."""
    return length_histogram(document_lengths(read_documents(spark, folder)))
