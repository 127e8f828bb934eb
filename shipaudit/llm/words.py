"""Words, n-grams and their 64-bit hashes for whole Arrow batches of text, in numpy.

Text columns reach Python workers as Arrow buffers: one array of UTF-8 bytes
and one of offsets.  The functions here work on those arrays directly, so a
document never becomes a list of Python strings.  Batches are cut into slices
of about a megabyte, which bounds memory by the longest single document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240501)).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_class(excluded: str) -> np.ndarray:
    """A table over bytes: true for word bytes, false for the ASCII characters in ``excluded``."""
    table = np.ones(256, dtype=bool)
    table[[ord(c) for c in excluded]] = False
    return table


#: Words are runs of anything but space, tab, line breaks, vertical tab and form feed.
SPACED = byte_class(" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, extended on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, factor in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(n, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        begin = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, begin + SLICE_BYTES, "right")))
        piece = data[begin : int(ends[last - 1])]
        up, down = _Powers.of(max(len(piece) + 1, SLICE_BYTES + 1))
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[piece] * up[: len(piece)], out=sums[1:])
        a, b = starts[first:last] - begin, ends[first:last] - begin
        out[first:last] = mix((sums[b] - sums[a]) * down[a])
        first = last
    return out


@dataclass
class Words:
    """The words of consecutive documents: byte spans, hashes and the document of each word."""

    first_row: int
    data: np.ndarray  # UTF-8 bytes of the documents, one after the other
    offsets: np.ndarray  # start byte of each document, and the end of the last
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # index of each document's first word, and the number of words

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def doc(self) -> np.ndarray:
        """The document, counted from 0 in this slice, that each word is in."""
        return np.repeat(np.arange(self.rows), self.counts)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts (word indexes) and hashes of all runs of ``n`` words within one document."""
        total = len(self.hashes) - n + 1
        if total <= 0:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        sums = self.hashes[:total].copy()
        for i in range(1, n):
            sums *= np.uint64(_BASE)
            sums += self.hashes[i : i + total]
        doc = self.doc
        starts = np.flatnonzero(doc[:total] == doc[n - 1 :])
        return starts, mix(sums[starts])


def covered(starts: np.ndarray, n: int | np.ndarray, total: int) -> np.ndarray:
    """Which of ``total`` places lie in a run of ``n`` places from one of ``starts``."""
    steps = np.bincount(starts, minlength=total + 1).astype(np.int64)
    steps -= np.bincount(starts + n, minlength=total + 1)[: total + 1]
    return np.cumsum(steps)[:total] > 0


def per_document(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of ``values``, one per word, for each document."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def text_slices(
    column: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and offsets of runs of rows with about ``max_bytes`` bytes; null is empty."""
    array = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return
    _, at, chars = array.buffers()
    offsets = np.frombuffer(at, np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(chars, np.uint8) if chars else np.empty(0, np.uint8)
    first = 0
    while first < len(array):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(first + 1, last), len(array))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(
    column: pa.Array, kind: np.ndarray = SPACED, lower: bool = False, max_bytes: int = SLICE_BYTES
) -> Iterator[Words]:
    """The words of a text column, slice by slice; ``lower`` turns A-Z into a-z first."""
    for first, data, offsets in text_slices(column, max_bytes):
        if lower:
            data = _LOWER[data]
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[:-1] = kind[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[1:-1]  # a document's first byte begins a word even if the text before it ended in one
        begins[edges] = inside[edges]
        starts = np.flatnonzero(begins)
        stops = np.zeros(len(data) + 1, dtype=bool)
        stops[1:] = inside[:-1] & ~inside[1:]
        stops[edges[edges > 0]] |= inside[edges[edges > 0] - 1]
        ends = np.flatnonzero(stops)
        bounds = np.searchsorted(starts, offsets)
        yield Words(first, data, offsets, starts, ends, span_hashes(data, starts, ends), bounds)
