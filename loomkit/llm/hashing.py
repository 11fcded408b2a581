"""Vectorised 64-bit hashing of words and word windows."""

from __future__ import annotations

import numpy as np
import xxhash

#: Distinct words remembered per worker before the memory is emptied.
REMEMBERED = 300_000


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective finaliser that spreads the bits of 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Word (bytes) -> 64-bit hash, filled on first use."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` consecutive words, order kept in the
    hash; empty when there are fewer words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, width):
        out = mix(out) + hashes[i:i + n]
    return mix(out)


def shingle_set(words: list[bytes], width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's ``width``-word shingles.  With fewer
    words the whole sequence is one shingle; without words the set is empty."""
    if not words:
        return np.empty(0, np.uint64)
    found = hashes.of(words)
    return np.unique(windows(found, min(width, len(words))) + np.uint64(min(width, len(words))))
