"""Fitting small numpy models on labelled documents and scoring all others with them."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Arrays = dict[str, np.ndarray]


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document belongs to the fifth kept away from training; false without id."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str,
                    max_docs: int) -> DataFrame:
    """``text, label`` of at most ``max_docs`` labelled documents that are not held out.

    They are chosen by a hash of their id. Rows without an id or a label are left out; where
    an id is labelled more than once, the largest label counts.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .where(~held_out()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", "label")


def fit(sample: DataFrame, train: Callable[[list[str], np.ndarray], Arrays]) -> Arrays:
    """Run ``train(texts, labels)`` on a bounded sample, in one task, and fetch its arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += [t or "" for t in batch["text"].to_pylist()]
            labels += batch["label"].to_pylist()
        # rows arrive in any order; a fixed one gives the same model each time
        order = sorted(range(len(texts)), key=lambda i: (texts[i], labels[i]))
        out = io.BytesIO()
        np.savez(out, **train([texts[i] for i in order],
                              np.array([labels[i] for i in order], np.float64)))
        yield pa.RecordBatch.from_pydict({"model": pa.array([out.getvalue()], pa.binary())})

    rows = sample.repartition(1).mapInArrow(run, "model binary").collect()
    if not rows:  # an empty sample may have no task at all
        return train([], np.zeros(0))
    with np.load(io.BytesIO(rows[0]["model"])) as found:
        return dict(found)


def score(docs: DataFrame, model: Arrays,
          scorer: Callable[[Arrays], Callable[[list[str]], list[float]]],
          threshold: float) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row's whole text, null as empty.

    Each task asks ``scorer(model)`` once for the function that scores a list of texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = scorer(shared.value)
        for batch in batches:
            found = scores([t or "" for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.float64())], ["doc_id", "score"])

    scored = (docs.select(F.col("doc_id").cast("long"), "text")
              .mapInArrow(run, "doc_id long, score double"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


class Adam:
    """Adam steps for one array, with weight decay."""

    def __init__(self, value: np.ndarray, rate: float, decay: float = 0.0):
        self.value, self.rate, self.decay = value, rate, decay
        self.mean, self.square, self.steps = np.zeros_like(value), np.zeros_like(value), 0

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        gradient = gradient + self.decay * self.value
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.001 * (gradient ** 2 - self.square)
        self.value -= (self.rate * self.mean / (1 - 0.9 ** self.steps)
                       / (np.sqrt(self.square / (1 - 0.999 ** self.steps)) + 1e-8))


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
