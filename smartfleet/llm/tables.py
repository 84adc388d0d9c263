"""Reading the corpus tables; every job asks only for the columns it uses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet.sources.tables import table_path
from smartfleet.storage import checkpoint


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``documents``: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(folder, "documents"))


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """``benchmark``: item_id, text."""
    return spark.read.parquet(table_path(folder, "benchmark"))


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``labels``: doc_id, quality, toxic."""
    return spark.read.parquet(table_path(folder, "labels"))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``pages``: page_id, url, html."""
    return spark.read.parquet(table_path(folder, "pages"))


def join_side(side: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """``side``, a checkpointed table of ids, marked for broadcast if it is small enough.

    ``max_rows`` rows of a few numbers stay within some tens of megabytes. A longer table is
    left to an ordinary shuffled join.
    """
    return F.broadcast(side) if side.count() <= max_rows else side


def row_key(docs: DataFrame) -> Column:
    """A number for a row's id and text, never null.

    Filters decide by it, so rows that share an id, or have none, are judged one by one.
    """
    return F.xxhash64(docs["doc_id"], docs["text"])


def by_row_key(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with the row's key in place of its id."""
    return docs.select(row_key(docs).alias("doc_id"), "text")


def without_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is not among the ``doc_id`` of ``keys``."""
    keys = join_side(checkpoint(keys.select("doc_id").distinct()))
    return docs.join(keys, row_key(docs) == keys["doc_id"], "left_anti")
