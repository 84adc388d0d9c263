"""Packing documents into token sequences of a fixed length with little padding.

Each task streams its documents once, with a fixed number of open windows. A document fills
whole windows by itself as often as it can; its remainder goes into the open window that it
fills best. When it fits none, the fullest window is closed and a new one opened. At the end
of a partition the windows still open are merged: their pieces are laid end to end and cut
at the window length, so only the last one is padded. No rows are shuffled and memory does
not depend on the size of the input.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet.llm.tables import read_documents
from smartfleet.llm.tokens import ID_BYTES, part_encoder, tokenizer_definition

WINDOW = 2048
OPEN_WINDOWS = 128
END_ID = 1

#: doc_id, start, length, doc_tokens, sequence_id, offset, ids
PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ("ids", pa.binary())])
PIECES_DDL = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
              "offset long, ids binary")

Piece = tuple[int, int, int, bytes]  # doc_id, start, doc_tokens, ids


def fill_windows(documents: Iterable[tuple[int, bytes]], window: int = WINDOW,
                 open_windows: int = OPEN_WINDOWS) -> Iterator[list[Piece]]:
    """Closed windows as lists of pieces, from documents given as (doc_id, packed ids)."""
    room: list[tuple[int, int]] = []  # free ids and number of each open window, sorted
    held: dict[int, list[Piece]] = {}
    opened = 0
    full = window * ID_BYTES
    for doc_id, ids in documents:
        total = len(ids) // ID_BYTES
        whole = len(ids) // full * full
        for at in range(0, whole, full):
            yield [(doc_id, at // ID_BYTES, total, ids[at:at + full])]
        rest = (len(ids) - whole) // ID_BYTES
        if not rest:
            continue
        piece = (doc_id, whole // ID_BYTES, total, ids[whole:])
        at = bisect_left(room, (rest, -1))
        if at < len(room):
            free, number = room.pop(at)
        else:
            if len(room) == open_windows:
                yield held.pop(room.pop(0)[1])
            free, number = window, opened
            held[number] = []
            opened += 1
        held[number].append(piece)
        if free == rest:
            yield held.pop(number)
        else:
            insort(room, (free - rest, number))
    yield from _merge((p for _, number in room for p in held[number]), window)


def _merge(pieces: Iterable[Piece], window: int) -> Iterator[list[Piece]]:
    """Pieces laid end to end and cut into windows, all full but the last."""
    current: list[Piece] = []
    free = window * ID_BYTES
    for doc_id, start, total, ids in pieces:
        while ids:
            taken, ids = ids[:free], ids[free:]
            current.append((doc_id, start, total, taken))
            start += len(taken) // ID_BYTES
            free -= len(taken)
            if not free:
                yield current
                current, free = [], window * ID_BYTES
    if current:
        yield current


def _rows(windows: Iterable[list[Piece]], first_id: int,
          batch_rows: int = 2000) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    for sequence_id, pieces in enumerate(windows, first_id):
        offset = 0
        for doc_id, start, total, ids in pieces:
            length = len(ids) // ID_BYTES
            rows.append((doc_id, start, length, total, sequence_id, offset, ids))
            offset += length
        if len(rows) >= batch_rows:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], schema=PIECES)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], schema=PIECES)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW,
                   open_windows: int = OPEN_WINDOWS, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents placed in token sequences of at most ``window`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every document ends
    with ``end_id``, so a null or empty text is that id alone; repeated rows are packed each
    time; an empty table gives no rows. A row is one piece: the document's ids from ``start``
    on, ``length`` of them, stored in ``ids`` as little-endian unsigned 32-bit numbers, at
    ``offset`` in sequence ``sequence_id``. Sequence numbers are unique, not gapless. A task
    that is run again after a lost executor gives the same pieces.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = part_encoder(definition.value)
        encoded = ((doc_id, ids + end) for batch in batches
                   for doc_id, ids in zip(batch["doc_id"].to_pylist(),
                                          encoder.encode(s.as_py() for s in batch["text"])))
        yield from _rows(fill_windows(encoded, window, open_windows),
                         TaskContext.get().partitionId() << 40)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES_DDL)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of ``documents`` lies in the packed sequences, with checksums."""
    return pack_documents(read_documents(spark, folder)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
