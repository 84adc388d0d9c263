"""Near-duplicate documents: LSH forest over MinHash signatures, confirmed on full sets.

1. Documents with the same shingle set are one class, represented by the smallest doc_id.
2. Every class enters ``TREES`` sorted orders of signatures, each starting at another
   position of the signature. Classes that agree on the first elements of an order stand
   next to each other there. Such a region is compared signature by signature; where it is
   larger than ``REGION`` classes, it is divided by further elements, as deep as the region
   needs. A range partitioning holds each order, so a region that is larger than a task's
   share is spread over several tasks.
3. The likely links give groups, and within a group every pair of classes is decided on the
   full shingle sets. Groups larger than ``BLOCK`` classes are compared block against block,
   each pair of blocks in a task of its own.
4. Confirmed links, as few per group as keep it connected, give the final components.

A pair with similarity 0.75 shares four given elements with probability 0.32, so one of 24
orders brings it together with probability 0.9999. Nothing is capped: any number of copies
and partners is handled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet.llm.components import connected_components
from smartfleet.llm.shingles import HASHES, shingle_set, signature
from smartfleet.llm.tables import by_row_key, join_side, read_documents, row_key, without_rows
from smartfleet.storage import checkpoint

MIN_PERCENT = 75
TREES = 24
DEPTH = 4
#: Equal signature elements, of 96, from which a pair is likely enough to be compared fully:
#: 58 %, nearly four standard errors below a similarity of 0.75.
LIKELY = 56
REGION = 1024
BLOCK = 1024

LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def document_signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, signature`` per row; the last two null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py())
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes())
                               if len(shingles) else None)
                signatures.append(signature(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "digest", "signature"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(sign, "doc_id long, n_shingles long, digest binary, signature binary"))


def _stars(near: np.ndarray) -> Iterator[np.ndarray]:
    """The connected groups of a square table of links, as positions, without single ones."""
    waiting = np.ones(len(near), bool)
    for start in range(len(near)):
        if not waiting[start]:
            continue
        group = np.zeros(len(near), bool)
        front = [start]
        group[start] = True
        while len(front):
            reached = near[front].any(axis=0) & ~group
            group |= reached
            front = np.flatnonzero(reached)
        waiting &= ~group
        if group.sum() > 1:
            yield np.flatnonzero(group)


def _region_links(ids: np.ndarray, labels: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """Links within one region of an order, as pairs of ids: each group to its smallest."""
    if len(ids) > REGION:
        if depth < labels.shape[1]:
            cuts = np.flatnonzero(labels[1:, depth] != labels[:-1, depth]) + 1
            close = (labels[cuts] == labels[cuts - 1]).sum(axis=1) > LIKELY
            yield np.stack([ids[cuts - 1], ids[cuts]], axis=1)[close]
            for part in np.split(np.arange(len(ids)), cuts):
                if len(part) > 1:
                    yield from _region_links(ids[part], labels[part], depth + 1)
        else:  # equal signatures throughout
            yield np.stack([np.full(len(ids), ids.min()), ids], axis=1)
        return
    near = np.zeros((len(ids), len(ids)), bool)
    for i in range(len(ids)):
        near[i] = (labels == labels[i]).sum(axis=1, dtype=np.uint8) > LIKELY
    for group in _stars(near):
        members = ids[group]
        yield np.stack([np.full(len(members), members.min()), members], axis=1)


def _order_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Likely links from rows ``label, doc_id`` sorted by label, one region after another."""
    width = 1 + HASHES
    ids, labels = np.empty(0, np.int64), np.empty((0, width), np.uint8)
    for batch in _with_end(batches):
        if batch is not None:
            ids = np.concatenate([ids, batch["doc_id"].to_numpy()])
            more = np.frombuffer(b"".join(batch["label"].to_pylist()), np.uint8)
            labels = np.concatenate([labels, more.reshape(-1, width)])
        if not len(ids):
            continue
        new = (labels[1:, :1 + DEPTH] != labels[:-1, :1 + DEPTH]).any(axis=1)
        starts = np.concatenate([[0], np.flatnonzero(new) + 1, [len(ids)]])
        sizes = np.diff(starts)
        if batch is not None:  # the last region may go on in the next batch
            starts, sizes = starts[:-1], sizes[:-1]
        found = []
        pairs = starts[:len(sizes)][sizes == 2]
        near = (labels[pairs] == labels[pairs + 1]).sum(axis=1) > LIKELY
        found.append(np.stack([ids[pairs], ids[pairs + 1]], axis=1)[near])
        for k in np.flatnonzero(sizes > 2):
            region = slice(starts[k], starts[k + 1])
            found.extend(_region_links(ids[region], labels[region], 1 + DEPTH))
        links = np.concatenate(found)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])],
                                         schema=LINKS)
        if batch is not None:
            ids, labels = ids[starts[-1]:], labels[starts[-1]:]


def _with_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def likely_links(classes: DataFrame) -> DataFrame:
    """``a, b``: links between classes (``doc_id, signature``) that the forest finds."""
    entries = (classes.select("doc_id", "signature",
                              F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("t"))
               .select("doc_id", F.expr(
                   f"concat(unhex(lpad(hex(t), 2, '0')), substring(signature, {DEPTH} * t + 1),"
                   f" substring(signature, 1, {DEPTH} * t))").alias("label")))
    return (entries.repartitionByRange("label").sortWithinPartitions("label")
            .mapInArrow(_order_links, "a long, b long"))


def _similar(one: np.ndarray, sets: list[np.ndarray], posts: tuple) -> np.ndarray:
    """Which of ``sets`` reach the similarity with ``one``, by counting shared shingles."""
    shingles, starts, owners = posts
    at = np.searchsorted(shingles, one)
    counts = starts[at + 1] - starts[at]
    ends = np.cumsum(counts)
    places = np.arange(ends[-1]) + np.repeat(starts[at] - (ends - counts), counts)
    shared = np.bincount(owners[places], minlength=len(sets))
    union = np.array([len(s) for s in sets]) + len(one) - shared
    return 100 * shared >= MIN_PERCENT * union


def exact_groups(sets: list[np.ndarray]) -> list[list[int]]:
    """Positions of sets connected by pairs of sufficient similarity, without single ones."""
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        union = len(sets[0]) + len(sets[1]) - shared
        return [[0, 1]] if 100 * shared >= MIN_PERCENT * union else []
    every = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(every, kind="stable")
    shingles, starts = np.unique(every[order], return_index=True)
    posts = shingles, np.append(starts, len(every)), owners[order]
    waiting = np.ones(len(sets), bool)
    groups = []
    for start in range(len(sets)):
        if not waiting[start]:
            continue
        waiting[start] = False
        group = [start]
        for i in group:
            if not waiting.any():
                break
            reached = np.flatnonzero(_similar(sets[i], sets, posts) & waiting)
            waiting[reached] = False
            group.extend(reached.tolist())
        if len(group) > 1:
            groups.append(group)
    return groups


def _confirmed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Confirmed links from rows ``part, doc_id, text`` in which equal parts are adjacent."""
    part, ids, sets = None, [], []
    for batch in _with_end(batches):
        links = []
        rows = zip(*(batch[c].to_pylist() for c in ("part", "doc_id", "text"))) \
            if batch is not None else [(None, None, None)]
        for key, doc_id, text in rows:
            if key != part:
                for group in exact_groups(sets) if len(sets) > 1 else []:
                    least = min(ids[i] for i in group)
                    links.extend((least, ids[i]) for i in group)
                part, ids, sets = key, [], []
            ids.append(doc_id)
            sets.append(shingle_set(text))
        if links:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*links))], schema=LINKS)


def confirmed_links(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``a, b``: links decided on full shingle sets within ``groups`` (``node, root``)."""
    members = groups.unionByName(
        groups.select(F.col("root").alias("node"), "root").distinct())
    blocks = groups.groupBy("root").agg(
        F.ceil((F.count(F.lit(1)) + 1) / BLOCK).cast("int").alias("blocks"))
    members = checkpoint(members.join(blocks, "root").select(
        F.col("node").alias("doc_id"), "root", "blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    texts = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
             .join(join_side(members), "doc_id")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("root", F.least(own, "other"), F.greatest(own, "other"))
                     .alias("part"), "doc_id", "text"))
    return (texts.repartition("part").sortWithinPartitions("part")
            .mapInArrow(_confirmed, "a long, b long"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its near-duplicate class.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``component_id`` is
    the smallest doc_id reachable over links between documents whose shingle sets have a
    Jaccard similarity of at least 0.75, and ``kept`` marks that document. Null and empty
    texts are linked with nothing. Rows with a null doc_id form no links and are kept.
    """
    signed = checkpoint(document_signatures(docs))
    classes = checkpoint(
        signed.where("digest is not null and doc_id is not null").groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")))
    groups = connected_components(likely_links(classes))
    roots = connected_components(confirmed_links(docs, groups))
    known = (classes.select("digest", F.col("doc_id").alias("node")).join(roots, "node", "left")
             .select("digest", F.coalesce("root", "node").alias("component_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.join(known, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate class, the one with the least id.

    Rows without an id come last in that order. Rows that repeat both id and text are one
    document and leave one row, null and empty texts included.
    """
    classes = near_duplicate_classes(by_row_key(docs)).groupBy("doc_id").agg(
        F.first("component_id").alias("component_id"), F.count(F.lit(1)).alias("times"))
    ids = docs.select(row_key(docs).alias("doc_id"), docs["doc_id"].alias("id")).distinct()
    rows = checkpoint(classes.join(ids, "doc_id").select(
        "doc_id", "component_id", "times",
        F.struct(F.col("id").isNull().alias("last"), "id", "doc_id").alias("place")))
    # joined by row, not by class, as one class may hold a large part of all rows
    least = rows.groupBy("component_id").agg(F.min("place").alias("place")).select(
        "place.doc_id", F.lit(True).alias("kept"))
    rows = checkpoint(rows.join(least, "doc_id", "left").select(
        "doc_id", "times", F.coalesce("kept", F.lit(False)).alias("kept")))
    repeated = join_side(checkpoint(rows.where("kept and times > 1").select("doc_id")))
    once = docs.join(repeated, row_key(docs) == repeated["doc_id"], "left_semi")
    return (without_rows(docs, rows.where("not kept or times > 1"))
            .unionByName(once.dropDuplicates(["doc_id", "text"])))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every row of ``documents``."""
    return near_duplicate_classes(read_documents(spark, folder))
