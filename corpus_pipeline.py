"""From raw documents to packed training sequences, one stored table after each stage.

Each stage takes the documents that the one before it kept. All but the last return the
columns of ``documents``; the last returns the packed pieces with their token ids. Every
stage's result is written before the next one reads it, so a lost executor or a restart
costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smartfleet.llm.decontamination import without_benchmark
from smartfleet.llm.near_duplicates import keep_one_of_each
from smartfleet.llm.packing import pack_documents
from smartfleet.llm.secret_scan import without_secrets
from smartfleet.llm.tables import read_benchmark, read_documents, read_labels
from smartfleet.llm.toxicity import without_toxic
from smartfleet.storage import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    return without_toxic(docs, read_labels(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the evaluation benchmark."""
    return without_benchmark(docs, read_benchmark(spark, folder))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return without_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of at most 2048."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``; returns the packed pieces."""
    out = new_run_dir(spark, "corpus_pipeline")
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
