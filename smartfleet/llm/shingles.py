"""Word shingles of whole texts as sets of 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
HASHES = 96

_WORD_FACTORS = np.random.default_rng(5).integers(1, 2**63, 64, dtype=np.uint64) * 2 + 1
_HASH_FACTORS = np.random.default_rng(6).integers(0, 2**31, HASHES, dtype=np.uint32) * 2 + 1
_HASH_MASKS = np.random.default_rng(7).integers(0, 2**32, HASHES, dtype=np.uint32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct shingles of a UTF-8 text, each ``size`` neighbouring words.

    A-Z are lower-cased and ASCII white space separates words. Fewer words make one shingle
    of the whole sequence; a null text or one without words has an empty set.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total += hashes[k:k + count] * _WORD_FACTORS[k]
    return np.unique(_mixed(total))


def signature(shingles: np.ndarray, block: int = 4096) -> bytes:
    """One byte from the smallest value of each of ``HASHES`` hash functions over a set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), block):
        part = (short[at:at + block] ^ _HASH_MASKS[:, None]) * _HASH_FACTORS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least.astype(np.uint8).tobytes()
