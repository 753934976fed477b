"""Array views of text columns inside Arrow batches.

A batch of texts is one UTF-8 buffer with offsets. The functions here find words
in that buffer, hash them and give per-document totals with array operations, so
no Python code runs per word. Words are maximal runs of anything but the ASCII
white space characters (space, tab, line feed, vertical tab, form feed, return).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Texts:
    """Consecutive documents: their bytes, and where each starts and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1

    def totals(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a per-byte flag or count over each document."""
        return per_position_totals(np.cumsum(per_byte, dtype=np.int64), self.offsets)


def per_position_totals(running: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Differences of a running sum at ``offsets``."""
    padded = np.concatenate([np.zeros(1, running.dtype), running])
    return padded[offsets[1:]] - padded[offsets[:-1]]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column as runs of whole documents of about ``size`` bytes; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        end = min(end, len(column))
        yield Texts(start, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start])
        start = end


@dataclass
class Words:
    """Byte spans of words, and at ``offsets`` the first word of each document."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def words(texts: Texts, separators: np.ndarray = SPACE) -> Words:
    """Spans between separators; a document's end also ends a word."""
    inside = ~separators[texts.data]
    begins, stops = inside.copy(), np.zeros(len(inside) + 1, bool)
    begins[1:] &= ~inside[:-1]
    stops[1:] = inside
    stops[:-1] &= ~inside
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(inside))]
    begins[edges] = inside[edges]
    stops[edges] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops), np.searchsorted(starts, texts.offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of a byte buffer, from which spans are hashed."""
    power, _ = _powers(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of the buffer; equal bytes give equal hashes."""
    _, inverse = _powers(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * inverse[starts])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive values, by its first position."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k:k + n]
    return mix(out)


def window_starts(offsets: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Flags for the word positions where a window of ``size`` fits its document."""
    fits = np.zeros(n_words + 1, np.int64)
    counts = np.diff(offsets)
    full = counts >= size
    np.add.at(fits, offsets[:-1][full], 1)
    np.add.at(fits, offsets[1:][full] - size + 1, -1)
    return np.cumsum(fits)[:max(0, n_words - size + 1)].astype(bool)
