"""Which tokens of two tokenizers cover the same parts of a text.

The ends of a text's tokens, in bytes, are two rising sequences. A shared end near the middle
is looked up by bisection and divides both; the halves are divided in the same way until
nothing is left to share. What remains are the smallest groups of tokens that cover the same
bytes. Each group's last two tokens end together, which links their ids.

Neither tokenizer joins a character to a space behind it, so texts are first cut there, and
each distinct part is encoded and aligned once per worker; natural text repeats its words.

Of two linked tokens the shorter one's bytes end the longer one. A token has no more endings
than bytes, so the table of linked ids is never longer than both vocabularies together have
bytes (under a million rows), whatever the size of the corpus. Every task can hold it.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet.llm.tables import read_documents
from smartfleet.llm.tokens import byte_alphabet, part_encoder, tokenizer_definition
from smartfleet.storage import new_run_dir

#: Characters of the parts that a worker keeps aligned, with 8 more for each part.
MAX_HELD = 2_400_000
#: Rows aligned at a time; their links take several times the room of their texts.
ROWS = 1000
SPACE = "▁"

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_BORDER = re.compile(r"(?<=\S)(?= )")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")

ENCODED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                     ("n_groups", pa.int64()), ("groups_sha256", pa.string()),
                     ("links", pa.binary())])
_ENCODED_SQL = ("doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
                "links binary")


def default_piece_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _shared_end(a: list[int], b: list[int], i: int, j: int, k: int, m: int) -> tuple | None:
    """Behind which tokens ``a[i:j]`` and ``b[k:m]`` end together, as near the middle as possible."""
    after = (i + j) // 2
    before = after - 1
    while after < j or before >= i:
        for at in (after, before):
            if i <= at < j:
                found = bisect_left(b, a[at], k, m)
                if found < m and b[found] == a[at]:
                    return at + 1, found + 1
        after, before = after + 1, before - 1
    return None


def aligned_groups(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """Smallest groups of tokens that cover the same bytes: ``a[i:j]`` with ``b[k:m]``.

    ``a`` and ``b`` are the rising ends of two token sequences over the same text.
    """
    groups, undivided = [], [(0, len(a), 0, len(b))] if a else []
    while undivided:
        i, j, k, m = undivided.pop()
        cut = j - i > 1 and m - k > 1 and _shared_end(a, b, i, j - 1, k, m - 1)
        if cut:
            undivided += (cut[0], j, cut[1], m), (i, cut[0], k, cut[1])
        else:
            groups.append((i, j, k, m))
    return groups


class PartAligner:
    """Encodes and aligns texts, and keeps what it found for the parts met lately.

    For each part that is: its numbers of tokens and of groups, the groups as text, the codes
    of its linked ids, and whether the pieces give its bytes back. When the parts kept reach
    ``MAX_HELD`` characters, those not met since the last time are forgotten.
    """

    def __init__(self, definition: str, model: bytes):
        import sentencepiece
        self._parts: dict[str, tuple] = {}
        self._older: dict[str, tuple] = {}
        self._held = 0
        self._ids = part_encoder(definition).ids
        alphabet = byte_alphabet()
        vocabulary = json.loads(definition)["model"]["vocab"]
        # byte-level tokens have a character for each byte
        self._a_length = {i: sum(c in alphabet for c in token) for token, i in vocabulary.items()}
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._pieces = pieces.encode
        self._space = pieces.piece_to_id(SPACE)
        self._b_bytes = [bytes([int(byte[1], 16)]) if (byte := _BYTE.fullmatch(piece))
                         else piece.replace(SPACE, " ").encode()
                         for piece in map(pieces.id_to_piece, range(pieces.get_piece_size()))]

    def _learn(self, parts: set[str]) -> None:
        """Encode and align parts, which come without the space before them."""
        known = parts & self._older.keys()
        self._parts.update((part, self._older[part]) for part in known)
        new = [*(parts - known)]
        for part, b in zip(new, self._pieces(new, num_threads=1)):
            self._parts[part] = self._aligned(f" {part}", b or [self._space])
        self._held += sum(map(len, parts)) + 8 * len(parts)

    def _aligned(self, part: str, b: list[int]) -> tuple:
        b_tokens = [self._b_bytes[i] for i in b]
        if b"".join(b_tokens) != part.encode():
            return 0, 0, 0, "", b"", False
        a = np.frombuffer(self._ids(part), "<u4").tolist()
        groups = aligned_groups([*accumulate([self._a_length[i] for i in a])],
                                [*accumulate(map(len, b_tokens))])
        shown_a, shown_b = [*map(str, a)], [*map(str, b)]
        text = ";".join([f"{','.join(shown_a[i:j])}|{','.join(shown_b[k:m])}"
                         for i, j, k, m in groups])
        links = array("q", [a[j - 1] * len(self._b_bytes) + b[m - 1] for _, j, _, m in groups])
        return len(a), len(b), len(groups), text, links.tobytes(), True

    def align(self, text: str | None) -> tuple[int, int, int, str, bytes]:
        """Tokens of both kinds, groups, their digest, and the codes of all linked ids."""
        if not text:
            return 0, 0, 0, "", b""
        spaced = f" {text}"
        parts = ([part[1:] for part in _BORDER.split(spaced)] if _SPACE_AFTER_SPACE.search(spaced)
                 else text.split(" "))
        if self._held > MAX_HELD:
            self._older, self._parts, self._held = self._parts, {}, 0
        if new := set(parts).difference(self._parts):
            self._learn(new)
        n_a, n_b, n_groups, groups, links, whole = zip(*map(self._parts.__getitem__, parts))
        if not all(whole):
            return 0, 0, 0, "", b""
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        return sum(n_a), sum(n_b), sum(n_groups), digest, b"".join(links)


@functools.lru_cache(maxsize=1)
def part_aligner(definition: str, model: bytes) -> PartAligner:
    """One aligner per worker process, kept between its tasks."""
    return PartAligner(definition, model)


def aligned_documents(docs: DataFrame, byte_tokenizer: str | None = None,
                      piece_model: str | None = None) -> DataFrame:
    """Every row's token groups, as counts and a digest, with ``links``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``links`` holds, for
    each group, the id in the byte-level vocabulary times the size of the piece vocabulary
    plus the id there, as 64-bit numbers. The digest is of ``a1,a2|b1;a3|b2,b3``. Texts that
    are null or empty, or that a tokenizer can't give back byte by byte, have no tokens: all
    counts are zero and the digest is empty.
    """
    with open(piece_model or default_piece_model(), "rb") as f:
        model = f.read()
    definition = tokenizer_definition(byte_tokenizer)
    files = docs.sparkSession.sparkContext.broadcast((definition, model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = part_aligner(*files.value)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                some = batch.slice(start, ROWS)
                columns = zip(*(aligner.align(text.as_py()) for text in some["text"]))
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], *map(pa.array, columns, ENCODED.types[1:])], schema=ENCODED)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _ENCODED_SQL)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link, n``: how often each pair of ids is linked in the whole corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = np.frombuffer(b"".join(batch["links"].to_pylist()), "<i8")
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(links, return_counts=True))],
                                             ["link", "n"])
    return (aligned.select("links").mapInArrow(count, "link long, n long")
            .groupBy("link").agg(F.sum("n").alias("n")))


def with_link_strength(aligned: DataFrame, n_pieces: int) -> DataFrame:
    """``aligned`` with, in place of ``links``, how usual they are in the corpus.

    ``n_links`` is their number, ``n_best`` counts those that no other link of the same piece
    exceeds, ``count_sum`` adds up how often each one's ids are linked.
    """
    table = link_counts(aligned).orderBy("link").toArrow()  # bounded by the vocabularies
    shared = aligned.sparkSession.sparkContext.broadcast(
        (table["link"].to_numpy(), table["n"].to_numpy()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = shared.value
        best = np.zeros(n_pieces, np.int64)
        np.maximum.at(best, codes % n_pieces, counts)
        is_best = counts == best[codes % n_pieces]
        for batch in batches:
            found = []
            for links in batch["links"]:
                at = np.searchsorted(codes, np.frombuffer(links.as_buffer(), "<i8"))
                found.append((len(at), int(is_best[at].sum()), int(counts[at].sum())))
            kept = [c for c in range(batch.num_columns) if batch.schema.names[c] != "links"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept),
                 *(pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 3))],
                [*(batch.schema.names[c] for c in kept), "n_links", "n_best", "count_sum"])

    schema = ", ".join(c for c in _ENCODED_SQL.split(", ") if not c.startswith("links"))
    return aligned.select(*ENCODED.names).mapInArrow(
        measure, f"{schema}, n_links long, n_best long, count_sum long")


def align_tokenizers(docs: DataFrame, byte_tokenizer: str | None = None,
                     piece_model: str | None = None) -> DataFrame:
    """Groups of every row's tokens in two vocabularies and how usual their links are.

    See ``aligned_documents`` for the rows, ``with_link_strength`` for the counts over the
    corpus. Texts are encoded once; their links are stored in the shared folder, and both
    counting and measuring read them there.
    """
    import sentencepiece
    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model or default_piece_model())
    spark = docs.sparkSession
    home = new_run_dir(spark, "token_alignment")
    (aligned_documents(docs, byte_tokenizer, piece_model)
     .write.option("compression", "zstd").parquet(home))
    return with_link_strength(spark.read.parquet(home), pieces.get_piece_size())


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """The alignment of a byte-level and a piece tokenizer over every row of ``documents``."""
    return align_tokenizers(read_documents(spark, folder)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
