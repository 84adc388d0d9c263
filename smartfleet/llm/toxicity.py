"""Toxic documents: subword embeddings averaged over a few words into a linear softmax.

A word is the average of the vectors of its character n-grams, so a misspelling that was
never seen still shares most of them. Vectors and the softmax over the two classes are
trained together. Toxic words are few in a long text and would vanish in an average over all
of it, so the classifier averages over ``SPAN`` neighbouring words and a document counts by
its worst span, in training and in scoring alike.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from smartfleet.llm.tables import by_row_key, read_documents, read_labels, without_rows
from smartfleet.llm.training import Adam, Arrays, fit, labelled_sample, score, sigmoid

#: At most this many labelled documents are used for training.
TRAINING_DOCS = 12_000
THRESHOLD = 0.5
SPAN = 3
GRAMS = (3, 4, 5)
BUCKET_BITS = 16
DIMENSIONS = 8
EPOCHS = 80
#: Words whose values a task keeps at most before it starts anew.
MAX_WORDS = 300_000
#: Texts whose new words are looked up together.
GROUP = 64

_WORD = re.compile(r"[^\W_]+")
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def word_grams(found: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of all words, and the word each belongs to.

    A word counts with a border mark at both ends, so each has at least one n-gram.
    """
    codes = np.frombuffer(f" {' '.join(found)} ".encode("utf-32-le"), np.uint32)
    borders = np.cumsum(codes == 32, dtype=np.int32)
    buckets, owners = [], []
    for n in GRAMS:
        count = len(codes) - n + 1
        if count <= 0:
            continue
        inside = np.flatnonzero((borders[n - 2:n - 2 + count] == borders[1:1 + count])
                                & (codes[1:1 + count] != 32))
        total = np.full(len(inside), n, np.uint32)
        for k in range(n):
            total = (total ^ codes[inside + k]) * _FACTORS[k]
            total ^= total >> np.uint32(15)
        buckets.append((total >> np.uint32(32 - BUCKET_BITS)).astype(np.uint16))
        owners.append(borders[inside + 1] - 1)
    return np.concatenate(buckets), np.concatenate(owners)


def _span_means(values: np.ndarray) -> np.ndarray:
    """Averages over each run of ``SPAN`` values, or over all of them if they are fewer."""
    size = min(SPAN, len(values))
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return (sums[size:] - sums[:-size]) / size


def train(texts: list[str], labels: np.ndarray) -> Arrays:
    """Train vectors and softmax; returns each n-gram's contribution and the bias."""
    numbers: dict[str, int] = {}
    docs = [np.array([numbers.setdefault(w, len(numbers)) for w in words(t)], np.int32)
            for t in texts]
    pairs = [(d, y) for d, y in zip(docs, labels) if len(d)]
    buckets = 1 << BUCKET_BITS
    if not pairs:
        return {"grams": np.zeros(buckets), "bias": np.array(-5.0)}
    y = np.array([y for _, y in pairs])
    grams, owners = word_grams(list(numbers))
    per_word = np.bincount(owners, minlength=len(numbers))
    flat = np.concatenate([d for d, _ in pairs])
    lengths = np.array([len(d) for d, _ in pairs])
    ends = np.cumsum(lengths)
    starts = ends - lengths
    sizes = np.minimum(lengths, SPAN)
    # each document's spans, end to end, and where they begin
    spans = lengths - sizes + 1
    span_ends = np.cumsum(spans)
    span_starts = span_ends - spans
    begins = np.arange(span_ends[-1], dtype=np.int32)
    begins += np.repeat((starts - span_starts).astype(np.int32), spans)
    span_sizes = np.repeat(sizes.astype(np.uint8), spans)

    random = np.random.default_rng(1)
    vectors = Adam(random.normal(0, 0.01, (buckets, DIMENSIONS)), 0.1, 1e-6)
    weights = Adam(random.normal(0, 1.0, DIMENSIONS), 0.05)
    bias = Adam(np.array([-1.0]), 0.1)
    # both classes count alike at first, as a whole
    rare = np.where(y > 0, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    for epoch in range(EPOCHS):
        value = vectors.value @ weights.value
        by_word = np.bincount(owners, value[grams], len(numbers)) / per_word
        if epoch < EPOCHS // 4:  # whole documents first, to learn which words matter
            at, size = starts, lengths
        else:
            sums = np.concatenate([[0.0], np.cumsum(by_word[flat])])
            means = sums[begins + span_sizes]
            means -= sums[begins]
            means /= span_sizes
            best = np.maximum.reduceat(means, span_starts)
            hit = np.flatnonzero(means == np.repeat(best, spans))
            hit = hit[np.searchsorted(hit, span_starts)]
            at, size = begins[hit], sizes
        places = (np.arange(size.sum())
                  + np.repeat(at - (np.cumsum(size) - size), size))
        owner = np.repeat(np.arange(len(y)), size)
        logits = np.bincount(owner, by_word[flat[places]], len(y)) / size + bias.value
        error = (sigmoid(logits) - y) * (rare if epoch < EPOCHS // 4 else 1 / len(y))
        to_words = np.bincount(flat[places], np.repeat(error / size, size), len(numbers))
        to_grams = np.bincount(grams, (to_words / per_word)[owners], buckets)
        slope = vectors.value.T @ to_grams
        vectors.step(to_grams[:, None] * weights.value)
        weights.step(slope)
        bias.step(np.array([error.sum()]))
    return {"grams": vectors.value @ weights.value, "bias": bias.value[0]}


class Toxicity(dict):
    """Scores texts by their worst span; holds the value of each word met so far."""

    def __init__(self, model: Arrays):
        super().__init__()
        self._grams, self._bias = model["grams"], model["bias"]

    def learn(self, found: list[str]) -> None:
        new = [w for w in set(found) if w not in self]
        if new:
            grams, owners = word_grams(new)
            values = np.bincount(owners, self._grams[grams]) / np.bincount(owners)
            self.update(zip(new, values.tolist()))

    def __call__(self, texts: list[str]) -> list[float]:
        """Each text's probability of being toxic; 0 without words."""
        scores = []
        for at in range(0, len(texts), GROUP):
            group = [words(text) for text in texts[at:at + GROUP]]
            if len(self) > MAX_WORDS:
                self.clear()
            self.learn([w for found in group for w in found])
            for found in group:
                values = np.fromiter(map(self.__getitem__, found), np.float64, len(found))
                scores.append(float(sigmoid(_span_means(values).max() + self._bias))
                              if len(found) else 0.0)
        return scores


def _fitted(docs: DataFrame, labels: DataFrame) -> Arrays:
    return fit(labelled_sample(docs, labels, "toxic", TRAINING_DOCS), train)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` per row of ``docs`` (``doc_id, text``).

    The classifier learns from ``labels`` (``doc_id, toxic``) of documents that are not held
    out. Null and empty texts score 0. Without any labels every text scores near 0.
    """
    return score(docs, _fitted(docs, labels), Toxicity, THRESHOLD)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows predicted toxic, whether or not they have an id."""
    found = score(by_row_key(docs), _fitted(docs, labels), Toxicity, THRESHOLD)
    return without_rows(docs, found.where("predicted = 1"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every row of ``documents``."""
    return toxicity_scores(read_documents(spark, folder), read_labels(spark, folder))
