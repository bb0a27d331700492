"""Words, lines and 64-bit hashes of whole Arrow text columns, computed with numpy.

Texts are read as UTF-8 bytes. The separators of a word are ASCII bytes, so a
word never begins or ends inside a character. A hash depends on the bytes of
its span alone, never on where the span stands or on which machine ran it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 3
_BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over the 256 bytes that is true inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


BLANKS = separators((0x09, 0x0D), (0x20, 0x20))
NOT_ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

EXACT = np.arange(256, dtype=np.uint8)
LOWER = EXACT.copy()
LOWER[65:91] += 32
#: Lower case, and every digit as 0.
FOLDED = LOWER.copy()
FOLDED[48:58] = 48

_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE)) | U64(1)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, U64)
    steps[0] = 1
    return np.cumprod(steps, dtype=U64)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = EXACT) -> np.ndarray:
    """A hash of each ``data[start:end]`` after mapping its bytes by ``fold``.

    The spans ascend and don't overlap. Differences of one running polynomial
    sum give all hashes of a block of bytes at once.
    """
    out = np.empty(len(starts), U64)
    cuts = np.searchsorted(starts, np.arange(0, len(data) + _BLOCK, _BLOCK))
    inverse = pow(_BASE, -1, 1 << 64)
    for a, b in zip(cuts, cuts[1:]):
        if a == b:
            continue
        low, high = int(starts[a]), int(ends[b - 1])
        size = max(_BLOCK, 1 << (high - low).bit_length()) + 1
        total = np.zeros(high - low + 1, U64)
        np.cumsum(_VALUES[fold[data[low:high]]] * _powers(_BASE, size)[: high - low], out=total[1:])
        at = starts[a:b] - low
        out[a:b] = (total[ends[a:b] - low] - total[at]) * _powers(inverse, size)[at]
    return mix(out)


def hash_runs(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words of one row, and the index of each run's first word."""
    if len(words) < n:
        return np.empty(0, U64), np.empty(0, np.int64)
    first = np.flatnonzero(rows[: len(rows) - n + 1] == rows[n - 1 :])
    total = np.zeros(len(words) - n + 1, U64)
    for k in range(n):
        total = mix(total + words[k : len(words) - n + 1 + k])
    return total[first], first


@dataclass
class Texts:
    """Some rows of a text column: row ``i`` is ``data[bounds[i]:bounds[i + 1]]``; null reads as empty."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, blank: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, start and end of every longest run of bytes that are not ``blank``."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~blank[self.data]
        fresh = np.zeros(len(self.data) + 1, bool)
        fresh[self.bounds] = True
        starts = np.flatnonzero(inside[1:] & (fresh | ~inside[:-1]))
        ends = np.flatnonzero(inside[:-1] & (fresh | ~inside[1:]))
        return np.searchsorted(self.bounds, starts, side="right") - 1, starts, ends

    def line_of(self, starts: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """A number for the line in which each word stands; it ascends over all rows."""
        return np.searchsorted(np.flatnonzero(self.data == 10), starts) + rows


def slices(column: pa.Array, most: int = 1 << 21) -> Iterator[tuple[int, Texts]]:
    """Cut a text column into runs of whole rows of about ``most`` bytes: the first row's index, and the texts.

    A longer row comes alone and whole.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, side="right")) - 1)
        yield row, Texts(data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


def per_row(rows: np.ndarray, count: int, weights: np.ndarray | None = None) -> np.ndarray:
    """How many entries each of ``count`` rows has, or the sum of their whole-number weights."""
    return np.bincount(rows, weights, count).astype(np.int64)
