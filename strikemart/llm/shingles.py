"""Hashed word shingles of whole texts.

Words are the parts of the lower-cased text between white space. A shingle is
`SHINGLE_WORDS` words in a row; a shorter text has one shingle of all its
words, and a text without words has none.
"""

from __future__ import annotations

import numpy as np
import xxhash

from strikemart.llm.texts import held

SHINGLE_WORDS = 5

# Distinct words remembered per Python worker, so that frequent ones are hashed once.
REMEMBERED_WORDS = 200_000


class _WordHashes(dict):
    """64-bit hashes of words, as bytes, filled in on demand."""

    def __missing__(self, word: str) -> bytes:
        digest = xxhash.xxh3_64_digest(word.encode())
        if len(self) < REMEMBERED_WORDS:
            self[word] = digest
        return digest


_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly (two xor-shift-multiply rounds); a one-to-one function."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every shingle of the text, in order, repeated shingles included."""
    words = text.lower().split()
    h = np.frombuffer(b"".join(map(held("words", _WordHashes).__getitem__, words)), np.uint64)
    if not len(h):
        return h
    width = min(SHINGLE_WORDS, len(h))
    joined = h[: len(h) - width + 1].copy()
    for i in range(1, width):
        joined = joined * _FACTOR + h[i : len(h) - width + 1 + i]
    return mix(joined)
