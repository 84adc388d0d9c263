"""Encoding whole texts with a byte-level BPE tokenizer, each distinct word once per worker.

The tokenizer's splitting rule never lets a token run across the border between a character
that is not white space and a space after it. Texts can therefore be cut at those borders,
the parts encoded separately, and the ids joined again: the result equals encoding the whole
text. Natural text repeats its words, so a table of encoded parts does most of the work. The
table is emptied when it reaches ``MAX_PARTS``, which bounds a worker's memory. Where a text
holds one of the tokenizer's added tokens literally, that token's id stands for it.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable

import numpy as np

MAX_PARTS = 300_000
MAX_PART_CHARS = 48
ID_BYTES = 4

#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_BORDER = re.compile(r"(?<=\S)(?= )")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer file's text, small enough to send along with a job's tasks."""
    with open(path or default_tokenizer(), encoding="utf-8") as f:
        return f.read()


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the characters from 256 on.
    """
    shown = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return ({chr(b): b for b in shown}
            | {chr(256 + i): b for i, b in enumerate(hidden)})


class PartEncoder(dict):
    """Encodes texts to packed little-endian unsigned 32-bit ids.

    As a dictionary it holds the ids of each part met so far, keyed by the part without the
    space before it.
    """

    def __init__(self, definition: str):
        import tiktoken
        super().__init__()
        data = json.loads(definition)
        added = {t["content"]: t["id"] for t in data["added_tokens"]}
        self._added = {token: np.asarray(i, "<u4").tobytes() for token, i in added.items()}
        longest_first = sorted(map(re.escape, added), key=len, reverse=True)
        self._split_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})").split
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): rank
                 for token, rank in data["model"]["vocab"].items() if token not in added}
        self._encode = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary

    def ids(self, text: str) -> bytes:
        return np.asarray(self._encode(text), dtype="<u4").tobytes()

    def __missing__(self, part: str) -> bytes:
        found = self.ids(" " + part)
        if len(part) <= MAX_PART_CHARS:
            self[part] = found
        return found

    def _ordinary(self, text: str) -> bytes:
        if _SPACE_AFTER_SPACE.search(text):
            first, *rest = _BORDER.split(text)
            rest = [part[1:] for part in rest]
        else:
            first, *rest = text.split(" ")
        return self.ids(first) + b"".join(map(self.__getitem__, rest))

    def encode(self, texts: Iterable[str | None]) -> Iterable[bytes]:
        """Each text's ids as bytes; a null or empty text has none."""
        for text in texts:
            if len(self) > MAX_PARTS:
                self.clear()
            first, *rest = self._split_added(text or "")
            yield self._ordinary(first) + b"".join(
                self._added[token] + self._ordinary(part)
                for token, part in zip(rest[::2], rest[1::2]))


@functools.lru_cache(maxsize=2)
def part_encoder(definition: str) -> PartEncoder:
    """One encoder per worker process, kept between its tasks."""
    return PartEncoder(definition)
