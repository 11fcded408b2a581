"""Words of many texts at once, as arrays.

A column of texts becomes one array of 64-bit word hashes with the places of the
words, straight from Arrow's buffers; no Python string is made."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loomkit.llm.hashing import mix

#: Bytes hashed at once.
BLOCK = 1 << 20
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER = _LETTERS.copy()
_LOWER[65:91] = _LETTERS[97:123]
_BASE = 0x2545F4914F6CDD1D


@dataclass
class Words:
    """Words of several texts in order.  ``bounds[i]:bounds[i + 1]`` are those of text
    ``i``; ``starts`` and ``ends`` are places in ``data``, the texts' bytes."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    text_bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """For each word the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def read_words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Words (runs without ASCII white space) of every text; null counts as empty.
    ``lower``: A-Z count as a-z."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    n = len(column)
    if not n:
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), none, none, np.zeros(1, np.int64), np.empty(0, np.uint8), np.zeros(1, np.int64))
    _, places, body = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~_SPACE[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | breaks))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | breaks))
    return Words(_hashes(data, starts, ends, _LOWER if lower else _LETTERS), starts, ends,
                 np.searchsorted(starts, offsets), data, offsets)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """A polynomial over the letters' random values for each word, well mixed."""
    out = np.empty(len(starts), np.uint64)
    up = powers(_BASE, BLOCK)
    down = powers(pow(_BASE, -1, 1 << 64), BLOCK)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + BLOCK, side="right")))
        size = int(ends[last - 1] - at)
        if size > len(up):  # one very long word
            up, down = powers(_BASE, size), powers(pow(_BASE, -1, 1 << 64), size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(letters[data[at:at + size]] * up[:size], out=sums[1:])
        a, b = starts[first:last] - at, ends[first:last] - at
        out[first:last] = (sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64)
        first = last
    return mix(out)
