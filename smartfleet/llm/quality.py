"""Text quality: a factorisation machine over hashed words, structure and length.

Besides a weight, every feature has a short vector; the product of two vectors is the weight
of the pair. The sum over all pairs follows from the squared sum and the sum of squares, so
a text is scored in time linear in its number of features. Features are a text's distinct
words, hashed, and its statistics (share of symbols, capitals, digits and repeated words,
word and line lengths, text length), each as one of a few ranges learned from the sample.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession

from smartfleet.llm.tables import read_documents, read_labels
from smartfleet.llm.training import Adam, Arrays, fit, labelled_sample, score, sigmoid

#: At most this many labelled documents are used for training.
TRAINING_DOCS = 6_000
THRESHOLD = 0.3
WORD_BITS = 15
RANGES = 8
FACTORS = 4
EPOCHS = 60

_KINDS = np.zeros(256, np.uint8)  # 0 other, 1 lower, 2 capital, 3 digit, 4 space, 5 symbol
_KINDS[[*b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]] = 5
_KINDS[[*b" \t\n\r\v\f"]] = 4
_KINDS[[*b"0123456789"]] = 3
_KINDS[[*range(ord("A"), ord("Z") + 1)]] = 2
_KINDS[[*range(ord("a"), ord("z") + 1)]] = 1


def describe(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a text's distinct words, and its statistics."""
    data = text.encode()
    words = data.split()
    size, count = max(1, len(data)), max(1, len(words))
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64, len(words))
    distinct, times = np.unique(hashes >> (32 - WORD_BITS), return_counts=True)
    kinds = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=6)
    follows = (hashes[1:] == hashes[:-1]).sum() / count
    statistics = [kinds[5] / size, kinds[2] / size, kinds[3] / size, kinds[0] / size,
                  follows, len(distinct) / count, times.max(initial=0) / count,
                  size / count, (data.count(b"\n") + 1) / count, np.log(size)]
    return distinct, np.array(statistics)


def _features(found: list[tuple[np.ndarray, np.ndarray]], cuts: np.ndarray):
    """Feature numbers and values of all texts end to end, and where each text begins."""
    statistics = np.stack([s for _, s in found])
    ranges = (statistics[:, :, None] > cuts).sum(axis=2)
    places = (1 << WORD_BITS) + np.arange(len(cuts)) * (cuts.shape[1] + 1) + ranges
    numbers = np.concatenate([np.concatenate([w, p]) for (w, _), p in zip(found, places)])
    words = np.array([len(w) for w, _ in found])
    lengths = words + len(cuts)
    starts = np.cumsum(lengths) - lengths
    values = np.repeat(1 / np.sqrt(np.maximum(words, 1)), lengths)
    values[(starts + words)[:, None] + np.arange(len(cuts))] = 1 / np.sqrt(len(cuts))
    return numbers, values, starts, lengths


def _forward(weights, vectors, bias, numbers, values, starts):
    """Each text's logit, and the sums of its vectors, by the sum-of-squares identity."""
    scaled = vectors[numbers] * values[:, None]
    sums = np.add.reduceat(scaled, starts)
    squares = np.add.reduceat(np.einsum("ij,ij->i", scaled, scaled), starts)
    linear = np.add.reduceat(weights[numbers] * values, starts)
    return bias + linear + 0.5 * ((sums ** 2).sum(axis=1) - squares), sums, scaled


def train(texts: list[str], labels: np.ndarray) -> Arrays:
    found = [describe(t) for t in texts]
    shares = np.arange(1, RANGES) / RANGES
    size = len(describe("")[1])
    cuts = (np.quantile(np.stack([s for _, s in found]), shares, axis=0).T
            if found else np.zeros((size, RANGES - 1)))
    features = (1 << WORD_BITS) + size * RANGES
    random = np.random.default_rng(1)
    weights = Adam(np.zeros(features), 0.1, 1e-5)
    vectors = Adam(random.normal(0, 0.05, (features, FACTORS)), 0.04, 1e-5)
    bias = Adam(np.zeros(1), 0.05)
    if found:
        numbers, values, starts, lengths = _features(found, cuts)
        for _ in range(EPOCHS):
            logits, sums, scaled = _forward(weights.value, vectors.value, bias.value,
                                            numbers, values, starts)
            error = (sigmoid(logits) - labels) / len(labels)
            each = np.repeat(error, lengths) * values
            slope = np.repeat(sums, lengths, axis=0) - scaled
            weights.step(np.bincount(numbers, each, features))
            vectors.step(np.stack([np.bincount(numbers, each * slope[:, k], features)
                                   for k in range(FACTORS)], axis=1))
            bias.step(np.array([error.sum()]))
    return {"weights": weights.value, "vectors": vectors.value, "bias": bias.value,
            "cuts": cuts}


def quality_scorer(model: Arrays):
    """A function giving each text's probability of being of good quality."""
    def scores(texts: list[str]) -> list[float]:
        found = []
        for at in range(0, len(texts), 64):
            numbers, values, starts, _ = _features(
                [describe(t) for t in texts[at:at + 64]], model["cuts"])
            logits, _, _ = _forward(model["weights"], model["vectors"], model["bias"],
                                    numbers, values, starts)
            found += sigmoid(logits).tolist()
        return found
    return scores


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` per row of ``docs`` (``doc_id, text``).

    The machine learns from ``labels`` (``doc_id, quality``) of documents that are not held
    out. A null text is scored as an empty one. Without any labels every score is 0.5.
    """
    model = fit(labelled_sample(docs, labels, "quality", TRAINING_DOCS), train)
    return score(docs, model, quality_scorer, THRESHOLD)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every row of ``documents``."""
    return quality_scores(read_documents(spark, folder), read_labels(spark, folder))
