"""Hashes of words and word sequences, computed with numpy inside tasks.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return: exactly what ``bytes.split()`` cuts apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import xxhash

GAP = re.compile(rb"[ \t-\r]")
PART_BYTES = 1 << 22
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Another factor, for a second hash of the same words.
TWIN_MIX = np.uint64(0xC2B2AE3D27D4EB4F)
SHIFT = np.uint64(29)


def parts(data: bytes, size: int = PART_BYTES) -> Iterator[bytes]:
    """Cut a text between words into parts of about ``size`` bytes, so that the
    memory a very long text takes stays a small multiple of its length."""
    at = 0
    while at < len(data):
        gap = GAP.search(data, at + size)
        end = gap.start() if gap else len(data)
        yield data[at:end]
        at = end


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every word, in order."""
    found = [np.fromiter(map(xxhash.xxh3_64_intdigest, part.split()), np.uint64)
             for part in parts(data)]
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def sequence_hashes(words: np.ndarray, n: int, mix: np.uint64 = MIX) -> np.ndarray:
    """A 64-bit hash of every ``n`` consecutive words, at the place of the first."""
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n if len(out) else 0):
        out ^= words[k:k + len(out)]
        out *= mix
        out ^= out >> SHIFT
    return out


def shingles(data: bytes, n: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word sequences of a text; a shorter text
    counts as one sequence, a text without words has none."""
    words = word_hashes(data)
    return np.unique(sequence_hashes(words, min(n, len(words)))) if len(words) else words
