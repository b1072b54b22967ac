"""Vectorised word and shingle hashing over Arrow text columns.

The functions work on the UTF-8 bytes of a column, a bounded block of rows at
a time, so that memory follows the block (or the longest single text) and not
the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Words are separated by space and the control characters 9 to 13.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def lower_case(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z, other bytes as they are."""
    return _LOWER[data]


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            size = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(_BASE, size, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(_INVERSE, size, 1 << 64))])
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def inverse_powers(n: int) -> np.ndarray:
    """What moves the sum over a span that starts at each of ``n`` places to the front."""
    return _POWERS.to(n)[1]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)``; null texts have no bytes.

    A block holds whole texts, up to ``block_bytes`` of them or one longer text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    bytes_ = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(ends, ends[first] + block_bytes, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, bytes_[ends[first] : ends[end]], ends[first : end + 1] - ends[first]
        first = end
    # Workers live on after a task; what it no longer needs goes back to the system.
    pa.default_memory_pool().release_unused()


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums over the bytes, from which ``span_hashes`` takes every span's hash."""
    up, _ = _POWERS.to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=total[1:])
    return total


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, total: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal bytes wherever they lie."""
    total = prefix_hashes(data) if total is None else total
    _, down = _POWERS.to(len(data) + 1)
    return mix64((total[end] - total[start]) * down[start])


def word_spans(
    data: np.ndarray, offsets: np.ndarray, separates: np.ndarray = _IS_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; words never cross a text's end.

    ``separates`` tells for each byte value whether it stands between words.
    """
    n = len(data)
    inside = ~separates[data]
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:n]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(offsets, start, "right") - 1


def word_shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word shingles with their rows, A-Z in lower case.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.  Repeats are kept.
    """
    data = _LOWER[data]
    start, end, row = word_spans(data, offsets)
    word = span_hashes(data, start, end)
    words = np.bincount(row, minlength=len(offsets) - 1)
    span = np.minimum(words[row], size)
    begin = np.flatnonzero(np.arange(len(row)) + span <= np.cumsum(words)[row]) if len(row) else np.zeros(0, int)
    span = span[begin]
    out = span.astype(np.uint64)
    for k in range(size):
        has = span > k
        out[has] = mix64(out[has] * np.uint64(_BASE) + word[begin[has] + k])
    return out, row[begin]


def distinct_per_row(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop repeats of a hash within a row; the result is sorted by row, then hash."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]
