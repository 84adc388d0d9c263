"""Document fingerprints from content-defined chunks.

A gear hash over the last 32 bytes decides where a chunk ends, so chunk borders move with the
text around them and an insertion changes only the chunks it touches. Borders are harder to
meet before a chunk has its usual length and easier after, which keeps lengths close
together. The fingerprint is the set of chunk digests, each with its chunk's length: the
share of a document's length whose chunks another document also has measures how much of it
is contained there.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet.llm.tables import read_documents

SHORTEST, USUAL, LONGEST = 16, 56, 200
HARD_BITS, EASY_BITS = 7, 4

_GEAR = np.random.default_rng(3).integers(0, 2**32, 256, dtype=np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end; the last one at its length."""
    size = len(data)
    if size <= SHORTEST:
        return [size] if size else []
    hashes = _GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8, 16):  # after these the last 32 bytes count
        hashes[step:] += hashes[:-step] << np.uint32(step)
    easy = np.flatnonzero(hashes < 1 << (32 - EASY_BITS))
    hard = (easy[hashes[easy] < 1 << (32 - HARD_BITS)] + 1).tolist()
    easy = (easy + 1).tolist()
    ends, at = [], 0
    while size - at > SHORTEST:
        usual = at + USUAL
        i = bisect_left(hard, at + SHORTEST)
        if i < len(hard) and hard[i] < usual:
            at = hard[i]
        else:
            i = bisect_left(easy, usual)
            at = min(easy[i] if i < len(easy) else size, at + LONGEST, size)
        ends.append(at)
    if at < size:
        ends.append(size)
    return ends


def fingerprint(data: bytes) -> np.ndarray:
    """Sorted distinct chunks: 56 bits of digest, then 8 bits for the length less one."""
    starts = ends = chunk_ends(data)
    starts = [0, *ends[:-1]]
    digests = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts, ends)),
                          np.uint64, len(ends))
    lengths = np.array(ends, np.uint64) - np.array(starts[:len(ends)], np.uint64)
    return np.unique((digests & ~np.uint64(0xFF)) | (lengths - np.uint64(1)))


def _length(chunks: np.ndarray) -> int:
    return int((chunks & np.uint64(0xFF)).sum()) + len(chunks)


def containment(one: np.ndarray, other: np.ndarray) -> float:
    """The share of ``one``'s length that ``other`` also has; empty only equals empty."""
    if not len(one):
        return float(not len(other))
    return _length(np.intersect1d(one, other, assume_unique=True)) / _length(one)


def as_text(chunks: np.ndarray) -> str:
    return chunks.astype(">u8").tobytes().hex()


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` of every row; null and empty texts have an empty one."""
    @F.arrow_udf("string")
    def chunks(texts: pa.Array) -> pa.Array:
        return pa.array([as_text(fingerprint((t.as_py() or "").encode())) for t in texts])
    return docs.select("doc_id", chunks("text").alias("fingerprint"))


def _below(splits: list[int], value: Column) -> Column:
    """How many of the sorted ``splits`` are at most ``value``, looked up in two steps."""
    step = max(1, int(len(splits) ** 0.5))
    groups = [splits[i:i + step] for i in range(0, len(splits), step)]
    tops = F.lit([g[0] for g in groups])
    group = F.size(F.filter(tops, lambda s: s <= value))
    rest = F.size(F.filter(F.element_at(F.lit(groups), F.greatest(group, F.lit(1))),
                           lambda s: s <= value))
    return F.when(group == 0, 0).otherwise((group - 1) * step + rest)


def with_next(docs: DataFrame) -> DataFrame:
    """``part, borrowed, doc_id, text`` so that each document's next one follows it.

    The order is by descending doc_id, ending where it began. Documents are divided by id
    into as many parts as the session has shuffle partitions; each part ends with a borrowed
    copy of the first document of the part after it. The driver sees one id for each part.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    shares = [i / parts for i in range(1, parts)]
    splits = docs.stat.approxQuantile("doc_id", shares, 0.1 / parts) if shares else []
    splits = sorted({int(s) for s in splits})
    part = F.coalesce(_below(splits, F.col("doc_id")), F.lit(0)) if splits else F.lit(0)
    docs = docs.withColumn("part", part.cast("int"))
    firsts = sorted((r.part, r.doc_id) for r in
                    docs.groupBy("part").agg(F.max("doc_id").alias("doc_id")).collect())
    lent = [(doc_id, firsts[(i + 1) % len(firsts)][0])
            for i, (_, doc_id) in enumerate(firsts)]
    lent = F.broadcast(spark.createDataFrame(lent, "first_id long, borrower int"))
    rows = (docs.join(lent, F.col("doc_id") == F.col("first_id"), "left")
            .withColumn("part", F.explode(F.array_compact(F.array("part", -F.col("borrower") - 1))))
            .select(F.when(F.col("part") < 0, -F.col("part") - 1).otherwise(F.col("part"))
                    .alias("part"), (F.col("part") < 0).alias("borrowed"), "doc_id", "text"))
    return (rows.repartitionById(parts, F.col("part"))
            .sortWithinPartitions("part", "borrowed", F.desc_nulls_last("doc_id"), "text"))


EDITED = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
    ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    before = None
    for batch in batches:
        rows = []
        for part, borrowed, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            text = text or ""
            chunks = fingerprint(text.encode())
            if before and before[0] == part and not before[1]:
                _, _, own_id, own, own_chunks = before
                changed = len(own) // 3
                edited = (own[:len(own) - changed] + text[:changed]).encode()
                edited_chunks = fingerprint(edited)
                rows.append((own_id, len(own), hashlib.sha256(edited).hexdigest(),
                             as_text(own_chunks), as_text(edited_chunks),
                             containment(own_chunks, edited_chunks),
                             containment(own_chunks, chunks)))
            before = part, borrowed, doc_id, text, chunks
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), EDITED)], schema=EDITED)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How each document's fingerprint holds against an edit and against another document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The edited text has
    its last third replaced by the beginning of the next document, by descending doc_id.
    Null texts count as empty. A single document is its own next one; rows that repeat an id
    follow each other.
    """
    return with_next(docs).mapInArrow(
        _edits, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                "edited_fingerprint string, near_edited double, near_next double")


def fingerprint_robustness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every row of ``documents``, of its edited text, and their likeness."""
    return edited_fingerprints(read_documents(spark, folder))
