"""Finding benchmark passages in documents with the q-gram lemma and banded alignment.

Benchmark items are cut into overlapping windows that start no farther apart than the edits
allowed in one. An excerpt is then found wherever it begins, if it is as long as a window. An
edit changes at most ``q`` of a window's q-grams, so a text part within ``k`` edits shares all
but ``q * k`` of them, and they lie on neighbouring diagonals (position in the text less
position in the window). So shared q-grams are counted in overlapping bands of diagonals, and
only the bands that reach that number are aligned.

Q-grams that an item repeats often, as in a line of dashes, would meet every place of a
repetitive text, so they aren't counted. Windows with too few others to tell, and items shorter
than a window needs, are found as exact copies. The benchmark is taken in blocks of bounded
size, each indexed by every worker; documents are read once for each block and never shuffled.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet.llm.tables import by_row_key, read_benchmark, read_documents, without_rows

WINDOW = 100
STRIDE = 7
#: Edits allowed in a window, as a share of its length.
EDITS = 0.07
#: Items with fewer bytes are found only as exact copies, between other words, and then only
#: if they have at least ``FEWEST_WORDS``; a shorter one says too little to mark a document.
SHORTEST_ITEM = 32
FEWEST_WORDS = 3
#: Windows with fewer different q-grams, such as lines of dashes, say too little as well.
FEWEST_GRAMS = 16
#: How often an item may hold a q-gram that is counted.
REPEATS = 4
#: Places of shared q-grams looked at together; a text with more is searched in parts.
MOST_SHARED = 2_000_000
BLOCK_BYTES = 1 << 20

GRAM = 10
_TABLE_BITS = 21
_FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def normal(text: str | None) -> bytes:
    """Lower-cased, with each run of white space as one space."""
    return " ".join((text or "").lower().split()).encode()


def grams(data: bytes) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each position on."""
    count = len(data) - GRAM + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    mixed = eight[:count] * _FACTORS[0] + eight[GRAM - 8:GRAM - 8 + count] * _FACTORS[1]
    return mixed ^ (mixed >> np.uint64(29))


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, end to end."""
    ends = np.cumsum(counts, dtype=np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - counts), counts)


def _holds(data: bytes, text: bytes, alone: bool) -> bool:
    """Whether ``data`` has a copy of ``text``, ``alone`` if no letter or digit adjoins it."""
    at = data.find(text)
    while alone and at >= 0:
        around = data[max(0, at - 1):at] + data[at + len(text):at + len(text) + 1]
        if not any(chr(c).isalnum() or c >= 0x80 for c in around):
            break
        at = data.find(text, at + 1)
    return at >= 0


class Windows:
    """The windows of some benchmark items, and where each q-gram occurs in them."""

    def __init__(self, items: Iterable[tuple[int, str]]):
        self.items: list[int] = []
        self.texts: list[bytes] = []
        self.exact: dict[int, list[tuple[bytes, int, bool]]] = {}  # by one q-gram
        begins, places, firsts, counts, spread = ([np.empty(0, np.int32)] for _ in range(5))
        codes = [np.empty(0, np.uint64)]
        for item_id, text in items:
            data = normal(text)
            every = grams(data)
            if len(data) < SHORTEST_ITEM:
                if len(every) and len(data.split()) >= FEWEST_WORDS:
                    self.exact.setdefault(int(every[0]), []).append((data, item_id, True))
                continue
            last = max(0, len(data) - WINDOW)
            begin = np.array([*range(0, last, STRIDE), last], np.int32)
            _, same, times = np.unique(every, return_inverse=True, return_counts=True)
            place = np.flatnonzero(times[same] <= REPEATS).astype(np.int32)
            ends = np.minimum(begin + WINDOW, len(data)) - GRAM + 1
            held = np.searchsorted(place, ends) - np.searchsorted(place, begin)
            edits = ((ends + GRAM - 1 - begin) * EDITS).astype(np.int64)
            for start, end in zip(begin[held <= GRAM * edits], ends[held <= GRAM * edits]):
                if len(np.unique(every[start:end])) >= FEWEST_GRAMS:
                    rarest = start + int(np.argmin(times[same[start:end]]))
                    self.exact.setdefault(int(every[rarest]), []).append(
                        (data[start:start + WINDOW], item_id, False))
            first = np.searchsorted(begin, place + GRAM - WINDOW)
            counts.append((np.searchsorted(begin, place, "right") - first).astype(np.int32))
            firsts.append((first + len(self.items)).astype(np.int32))
            begins.append(begin)
            places.append(place)
            codes.append(every[place])
            spread.append(held)
            self.items += [item_id] * len(begin)
            self.texts += [data[start:start + WINDOW] for start in begin]
        lengths = np.array([len(t) for t in self.texts], np.int64)
        self.edits = (lengths * EDITS).astype(np.int64)
        self.needed = np.concatenate(spread) - GRAM * self.edits
        self.needed[self.needed <= 0] = WINDOW + 1  # more than any band holds
        self.begin = np.concatenate(begins)
        every = np.concatenate(codes)
        order = np.argsort(every, kind="stable")
        self.codes, starts = np.unique(every[order], return_index=True)
        self.starts = np.append(starts, len(every))
        # a q-gram is held once, with its place in the item and the windows around it
        self.place, self.first, self.count = (
            np.concatenate(x)[order] for x in (places, firsts, counts))
        self.weight = np.diff(np.append(0, np.cumsum(self.count, dtype=np.int64))[self.starts])
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[self.codes >> np.uint64(64 - _TABLE_BITS)] = True
        self.exact_codes = np.array(sorted(self.exact), np.uint64)

    def candidates(self, data: bytes) -> list[tuple[int, int]]:
        """Windows that share enough q-grams with a text, each with its first diagonal."""
        codes = grams(data)
        at = np.flatnonzero(self.seen[codes >> np.uint64(64 - _TABLE_BITS)])
        if not len(at) or not len(self.codes):
            return []
        entry = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        same = self.codes[entry] == codes[at]
        at, entry = at[same], entry[same]
        if len(at) < self.needed.min():
            return []
        if self.weight[entry].sum() > MOST_SHARED and len(data) > 8 * WINDOW:
            half = len(data) // 2  # the parts overlap by more than a window with its edits
            return self.candidates(data[:half + 2 * WINDOW]) + [
                (window, diagonal + half) for window, diagonal in self.candidates(data[half:])]
        counts = self.starts[entry + 1] - self.starts[entry]
        posts = _ranges(self.starts[entry], counts)
        around = self.count[posts]
        window = _ranges(self.first[posts], around)
        diagonal = (np.repeat(np.repeat(at, counts) - self.place[posts], around)
                    + self.begin[window] + WINDOW)
        step = self.edits[window] + 1  # a band is two steps wide and begins at every step
        band = diagonal // step
        width = len(data) + 2 * WINDOW
        keys = np.concatenate([window * width + band, window * width + band - 1])
        keys, shared = np.unique(keys, return_counts=True)
        keys = keys[shared >= self.needed[keys // width]]
        return [(int(w), int(b * (self.edits[w] + 1) - WINDOW))
                for w, b in zip(keys // width, keys % width)]

    def copies(self, data: bytes) -> set[tuple[bytes, int]]:
        """Exact copies of what can't be told by shared q-grams, with the item of each."""
        if not len(self.exact_codes):
            return set()
        held = self.exact_codes[np.isin(self.exact_codes, grams(data))]
        return {(text, item) for code in held.tolist() for text, item, alone in self.exact[code]
                if _holds(data, text, alone)}

    def matches(self, text: str | None) -> dict[int, tuple[int, int]]:
        """By item: how many of its windows a text holds, and the fewest edits of one."""
        data = normal(text)
        found: dict[int, int] = {}
        aligned: dict[tuple[int, bytes], int] = {}  # repetitive texts hold the same part often
        for window, diagonal in self.candidates(data):
            if found.get(window) == 0:
                continue
            allowed = int(self.edits[window])
            first, width = diagonal - allowed, 4 * allowed + 3
            part = window, data[max(0, first):first + width + WINDOW]
            if part not in aligned:
                aligned[part] = fewest_edits(self.texts[window], data, first, width)
            edits = aligned[part]
            if edits <= allowed:
                found[window] = min(edits, found.get(window, edits))
        items: dict[int, tuple[int, int]] = {}
        for _, item in self.copies(data):
            items[item] = items.get(item, (0, 0))[0] + 1, 0
        for window, edits in found.items():
            count, least = items.get(self.items[window], (0, edits))
            items[self.items[window]] = count + 1, min(least, edits)
        return items


@functools.lru_cache(maxsize=1)
def windows_of(items: tuple[tuple[int, str], ...]) -> Windows:
    """One index per worker process, kept between its tasks."""
    return Windows(items)


def fewest_edits(window: bytes, data: bytes, first: int, width: int) -> int:
    """Edits between ``window`` and the nearest part of ``data`` on ``width`` diagonals.

    Diagonal ``d`` pairs position ``j`` of the window with ``first + d + j`` of the data.
    """
    if window in data[max(0, first):first + width + len(window)]:
        return 0
    before, after = max(0, -first), max(0, first + width + len(window) - len(data))
    part = bytes(before) + data[max(0, first):first + width + len(window)] + bytes(after)
    text = np.frombuffer(part, np.uint8)
    steps = np.arange(width)
    edits = np.zeros(width, np.int64)
    for j, byte in enumerate(window):
        change = edits + (text[j:j + width] != byte)
        change[:-1] = np.minimum(change[:-1], edits[1:] + 1)
        edits = np.minimum.accumulate(change - steps) + steps
    return int(edits.min())


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, windows, edits``: documents that hold passages of benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other
    columns are ignored. A passage is a whole item of up to ``WINDOW`` bytes or a window of a
    longer one, with at most 7 % edits; case and white space do not matter. ``windows``
    counts the item's windows found, ``edits`` is the fewest in one. Items under
    ``SHORTEST_ITEM`` bytes, with three words at least, are found as exact copies. Null and
    empty texts match nothing; rows that repeat match each.
    """
    sc = docs.sparkSession.sparkContext
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES

    def found(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = sc.broadcast(tuple(sorted((tuple(r) for r in rows.distinct().collect()), key=str)))

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows_held = windows_of(shared.value)
            for batch in batches:
                rows = [(doc_id.as_py(), item, windows, edits)
                        for doc_id, text in zip(batch["doc_id"], batch["text"])
                        for item, (windows, edits) in windows_held.matches(text.as_py()).items()]
                columns = zip(*rows) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns],
                    ["doc_id", "item_id", "windows", "edits"])

        return (docs.select(F.col("doc_id").cast("long"), "text")
                .mapInArrow(match, "doc_id long, item_id long, windows long, edits long"))

    return reduce(DataFrame.unionByName, map(found, range(blocks)))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage, whether or not they have an id."""
    return without_rows(docs, benchmark_matches(by_row_key(docs), benchmark))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which rows of ``documents`` hold passages of which ``benchmark`` items."""
    return benchmark_matches(read_documents(spark, folder), read_benchmark(spark, folder))
