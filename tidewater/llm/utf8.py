"""Numpy views of Arrow text columns, word boundaries and rolling hashes, for use inside tasks.

All functions work on the concatenated UTF-8 bytes of many rows at once, so the cost per row is
a few vector operations and no Python loop runs over rows, words or characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Bytes handled at once; the temporary arrays of one chunk take about a hundred times as much.
CHUNK_BYTES = 1 << 20

#: Space and the control characters 9 to 13.
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

#: Odd multipliers of the two independent rolling hashes.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
LETTERS = [np.random.default_rng(base).integers(1, 2**63, 256, dtype=np.uint64) for base in BASES]


class Made(dict):
    """Tables made so far in this process.  It travels to tasks empty; cached functions can't travel at all."""

    def __reduce__(self):
        return Made, ()


POWERS = Made()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows in a row, and the offsets at which rows begin and end (null: empty)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, most: int = CHUNK_BYTES):
    """Ranges of whole rows with at most ``most`` bytes each; a longer row stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def text_chunks(column: pa.Array):
    """``(first row, bytes, offsets)`` of successive chunks of a text column."""
    data, offsets = text_bytes(column)
    for first, last in chunks(offsets):
        begin = offsets[first]
        yield first, data[begin:offsets[last]], offsets[first:last + 1] - begin


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the number of the first word of each row.

    Words are maximal runs of bytes that aren't ``blank`` (by default space and the controls 9 to
    13); they end with their row.  The last array has one entry more than there are rows.
    """
    solid = ~blank[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = solid[edges]
    ends[edges[1:] - 1] = solid[edges[1:] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of a base and of its inverse; the longest ones made are kept."""
    if base not in POWERS or len(POWERS[base][0]) < size:
        inverse = pow(base, -1, 1 << 64)
        POWERS[base] = (np.cumprod(np.full(size, base, np.uint64)), np.cumprod(np.full(size, inverse, np.uint64)))
    return POWERS[base]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Rolling:
    """64-bit hashes of any run of a sequence, equal for equal runs wherever they stand."""

    def __init__(self, values: np.ndarray, which: int = 0):
        if values.dtype == np.uint8:
            values = LETTERS[which][values]
        size = 1 << max(16, len(values).bit_length())
        power, self.inverse = _powers(BASES[which], size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[:len(values)], out=self.sums[1:])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all runs of ``length`` values, by start."""
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:count]) * self.inverse[:count])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, by start."""
    if len(values) < width:
        return values[:0]
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def window_anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` grams, the position of its smallest one (the first of equals).

    Equal runs have their anchor at the same place within them, so a repeated run has a repeated
    anchor gram; neighbouring runs mostly share one.
    """
    low = np.uint64((1 << max(20, len(grams).bit_length())) - 1)
    packed = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    return (sliding_min(packed, width) & low).astype(np.int64)


def whole_windows(offsets: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of the first ``count`` positions begin a run of ``length`` that ends within its row."""
    edge = np.zeros(offsets[-1] + 1, np.int32)
    np.add.at(edge, np.maximum(offsets[:-1], offsets[1:] - length + 1), 1)
    np.add.at(edge, offsets[1:], -1)
    return np.cumsum(edge[:count]) == 0


def join_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the given runs in a row, and the offsets between them."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    joined = np.empty(offsets[-1], data.dtype)
    # The index takes eight times the bytes it picks, so it is made for one chunk at a time.
    for first, last in chunks(offsets):
        begin, end = offsets[first], offsets[last]
        index = np.arange(begin, end) + np.repeat((starts - offsets[:-1])[first:last], sizes[first:last])
        joined[begin:end] = data[index]
    return joined, offsets


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow binary column of the runs between ``offsets``."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
