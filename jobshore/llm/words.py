"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, which bounds a
# task's memory; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20

BLANKS = bytes([0x20, *range(0x09, 0x0E)])
# Everything but digits, lower-case letters and characters beyond ASCII.
MARKS = bytes(b for b in range(0x80) if not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit integers that spreads every bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_powers: dict[str, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** n modulo 2 ** 64; kept for the usual slice length."""
    name = str(base)
    if name not in _powers or len(_powers[name]) <= n:
        steps = np.full(max(n, SLICE_BYTES) + 1, base, dtype=np.uint64)
        steps[0] = 1
        found = np.cumprod(steps, dtype=np.uint64)
        if n > 2 * SLICE_BYTES:
            return found
        _powers[name] = found
    return _powers[name]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each text's bounds; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if len(bounds) == 0 or bounds[-1] == bounds[0]:
        return np.empty(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], text: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``limit`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths.astype(np.int64)) // limit
        starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            yield batch.slice(a, b - a)


class Words:
    """The words of a column of texts: runs of bytes outside ``separators``.

    starts, ends -- each word's place in ``data``
    bounds       -- words of text i are numbers bounds[i] to bounds[i + 1]
    hashes       -- 64-bit hash of each word, A-Z taken as a-z
    """

    def __init__(self, column: pa.Array, separators: bytes):
        self.data, self.texts = data, texts = text_bytes(column)
        word = np.ones(256, dtype=bool)
        word[np.frombuffer(separators, dtype=np.uint8)] = False
        self.data = data = _LOWER[data]
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = word[data]
        new_text = np.zeros(len(data) + 1, dtype=bool)
        new_text[texts] = True
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | new_text[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | new_text[1:])) + 1
        self.bounds = np.searchsorted(self.starts, texts)
        if len(data):
            sums = np.zeros(len(data) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data))[:len(data)], out=sums[1:])
            self.hashes = mix((sums[self.ends] - sums[self.starts])
                              * _power(_BASE_INVERSE, len(data))[self.starts])
        else:
            self.hashes = np.empty(0, dtype=np.uint64)

    def __len__(self) -> int:
        return len(self.starts)
