"""Rearranging documents so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix, and the middle is moved to the end, behind
marks. Cuts are given in characters, or in bytes; texts are stored as bytes. Where a text is
ASCII both are the same, so only its other characters are recorded: where each stands, and
how many bytes more than one the characters up to it take. A cut is converted by looking up
the last such character before it; all characters since then take one byte each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet.llm.tables import read_documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentage of documents left as they are, and of the others with the suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


class WideCharacters:
    """Converts positions in UTF-8 data, knowing only its characters of several bytes."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)  # where such characters begin
        lead = data[self.bytes]
        more = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(more)])
        self.characters = self.bytes - self.excess[:-1]

    def to_bytes(self, characters: np.ndarray) -> np.ndarray:
        """The byte at which each character begins, given its number."""
        return characters + self.excess[np.searchsorted(self.characters, characters)]

    def to_characters(self, at: np.ndarray) -> np.ndarray:
        """How many characters begin before each byte.

        For a byte within a character that is the number of the next one.
        """
        before = np.searchsorted(self.bytes, at)
        inside = np.maximum(  # bytes of the last such character that lie behind ``at``
            self.bytes[before - 1] + 1 + np.diff(self.excess)[before - 1] - at, 0
        ) * (before > 0) if len(self.bytes) else 0
        return at + inside - self.excess[before]


def _rearranged(texts: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array,
                in_bytes: bool) -> pa.Array:
    """The texts' new order, with the characters of prefix and middle; see ``rearrange``."""
    texts = texts.cast(pa.large_binary())
    offsets, buffer = texts.buffers()[1:]
    begin = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(buffer or b"", np.uint8)[:begin[-1]]
    wide = WideCharacters(data)
    start = wide.to_characters(begin[:-1])
    cuts = []
    for cut in (first, second):
        cut = cut.to_numpy(zero_copy_only=False)
        at = wide.to_characters(begin[:-1] + cut) if in_bytes else start + cut
        cuts.append((at - start, wide.to_bytes(at)))
    (chars_a, a), (chars_b, b) = cuts
    whole = memoryview(data)
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    out = []
    for kind, i, j, k, end in zip(form.to_pylist(), begin, a, b, begin[1:]):
        if kind == "plain":
            out.append(bytes(whole[i:end]))
            continue
        p, m, s = whole[i:j], whole[j:k], whole[k:end]
        order = ((marks[0], p, marks[1], s) if kind == "psm" else (marks[1], s, marks[0], p))
        out.append(b"".join([*order, marks[2], m]))
    return pa.StructArray.from_arrays(
        [pa.array(out, pa.binary()).cast(pa.string()), pa.array(chars_a),
         pa.array(chars_b - chars_a)], ["text", "prefix_chars", "middle_chars"])


def rearrange(text: Column, first: Column, second: Column, form: Column,
              unit: str = "characters") -> Column:
    """``struct<text, prefix_chars, middle_chars>``: a text cut at two places, by its form.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain`` (as it
    is). ``first`` and ``second``, in this order, count ``characters`` or ``bytes`` from the
    text's start. A byte within a character cuts behind it. No argument may be null.
    """
    if unit not in ("characters", "bytes"):
        raise ValueError(f"unit must be characters or bytes, not {unit}")

    @F.arrow_udf("struct<text: string, prefix_chars: long, middle_chars: long>")
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array) -> pa.Array:
        return _rearranged(texts, first, second, form, unit == "bytes")
    return cut(text, first.cast("long"), second.cast("long"), form)


def restored(text: Column, form: Column) -> Column:
    """The original of a rearranged text."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix, suffix = (F.when(form == "psm", F.get(parts, F.lit(i)))
                      .otherwise(F.get(parts, F.lit(3 - i))) for i in (1, 2))
    return F.when(form == "plain", text).otherwise(
        F.concat(prefix, F.get(parts, F.lit(3)), suffix))


def fill_in_middle(docs: DataFrame, unit: str = "characters", epoch: int = 1,
                   plain_percent: int = PLAIN_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Every row's text rearranged for filling in the middle.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n`` (the text's length in ``unit``), ``form``, ``text``, ``prefix_chars`` and
    ``middle_chars`` (null where the text stays plain). ``epoch`` and doc_id alone decide form
    and cuts, so a repeated run gives the same result and another epoch another. Null and
    empty texts, and texts that hold a mark, stay plain. Rows without an id are cut alike,
    relative to their length.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(epoch).cast("string"),
                                F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       digest.alias("digest"))
    rows = rows.select(
        "doc_id", "text",
        (F.length("text") if unit == "characters" else F.octet_length("text"))
        .cast("long").alias("n"),
        *(F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}")
          for i in range(4)))
    plain = ((F.col("n") == 0) | F.col("text").rlike(f"{PREFIX}|{SUFFIX}|{MIDDLE}")
             | (F.col("h3") % 100 >= 100 - plain_percent))
    cuts = [F.col(h) % (F.col("n") + 1) for h in ("h1", "h2")]
    rows = rows.select(
        "doc_id", "n", "text", F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"),
        F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first_percent, "spm")
        .otherwise("psm").alias("form"))
    done = rows.withColumn("made", rearrange(F.col("text"), F.col("first"), F.col("second"),
                                             F.col("form"), unit))
    moved = F.col("form") != "plain"
    return done.select("doc_id", "n", "form", F.col("made.text").alias("text"),
                       *(F.when(moved, F.col(f"made.{c}")).alias(c)
                         for c in ("prefix_chars", "middle_chars")))


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of every row of ``documents``, rearranged and restored."""
    made = fill_in_middle(read_documents(spark, folder))
    return made.select(
        F.col("doc_id").cast("long"), "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
