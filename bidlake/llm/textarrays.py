"""Words and hashes of many texts at once, as numpy arrays over Arrow buffers.

Texts stay one UTF-8 buffer with offsets.  A word is a run of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return.  Hashes are
polynomials modulo 2**64 read off a prefix sum, so every word and every window
costs the same few array operations however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 1 << 19

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 2 * SLICE_BYTES), U(base), dtype=U)
        have[0] = 1
        have = _powers[base] = np.cumprod(have, dtype=U)
    return have[:n]


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread a hash over all 64 bits (the SplitMix64 finaliser)."""
    h = h + U(seed * BASE % (1 << 64))
    h ^= h >> U(30)
    h *= U(0xBF58476D1CE4E5B9)
    h ^= h >> U(27)
    h *= U(0x94D049BB133111EB)
    h ^= h >> U(31)
    return h


def window_hashes(values: np.ndarray, start: np.ndarray | slice, width: int | np.ndarray,
                  seed: int = 0) -> np.ndarray:
    """Hash of values[start : start + width] for every start."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=U)
    np.cumsum(values.astype(U) * powers(BASE, n), out=sums[1:])
    if isinstance(start, slice):
        start = np.arange(start.start, start.stop)
    h = (sums[start + width] - sums[start]) * powers(BASE_INVERSE, n + 1)[start]
    return mix(h, seed)


@dataclass
class Texts:
    """Consecutive texts: text i is data[offsets[i] : offsets[i + 1]]."""
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of some texts; text i has words first[i] : first[i + 1]."""
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and text of each run of `width` words inside one text."""
        count = np.maximum(np.diff(self.first) - width + 1, 0)
        return ranges(self.first[:-1], count), np.repeat(np.arange(len(count)), count)


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[i], first[i] + 1, .. for count[i] values, for every i."""
    before = np.cumsum(count) - count
    return np.repeat(first - before, count) + np.arange(count.sum())


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The texts of an Arrow column; null is the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return Texts(raw[offsets[0]:offsets[-1]], offsets - offsets[0])


def slices(texts: Texts, size: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Whole texts in slices of about `size` bytes, each with its first row."""
    at, n = 0, len(texts)
    while at < n:
        to = int(np.searchsorted(texts.offsets, texts.offsets[at] + size, side="right")) - 1
        to = min(max(to, at + 1), n)
        low, high = texts.offsets[at], texts.offsets[to]
        yield at, Texts(texts.data[low:high], texts.offsets[at:to + 1] - low)
        at = to


def words_of(texts: Texts, lower: bool = False) -> Words:
    """Split texts into words and hash each; `lower` folds A-Z first."""
    data, offsets = texts.data, texts.offsets
    n = len(data)
    inside = ~SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(offsets))
    edge = offsets[:-1][filled]
    begins[edge] = inside[edge]
    edge = offsets[1:][filled] - 1
    ends[edge] = inside[edge]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    if lower:
        data = LOWER[data]
    values = data.astype(U) + U(1)
    hashes = window_hashes(values, start, end - start) if n else np.zeros(0, U)
    return Words(start, end, first, hashes)


def words_in_slices(texts: Texts, lower: bool = False) -> Words:
    """`words_of` with the temporary arrays of one slice at a time."""
    parts, words, byte = [], 0, 0
    for _, part in slices(texts):
        w = words_of(part, lower)
        parts.append(Words(w.start + byte, w.end + byte, w.first[:-1] + words, w.hashes))
        words, byte = words + len(w.start), byte + len(part.data)
    if not parts:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(1, np.int64), np.zeros(0, U))
    return Words(*(np.concatenate([getattr(p, k) for p in parts]) for k in ("start", "end")),
                 np.concatenate([*(p.first for p in parts), [words]]),
                 np.concatenate([p.hashes for p in parts]))
