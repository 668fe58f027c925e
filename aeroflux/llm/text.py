"""Whole texts as arrays of UTF-8 bytes, and the words and hashes in them.

The Python side of the text operators works on Arrow string columns in place:
one byte array for many documents plus the position where each one starts. All
functions are vectorised over that array, so the cost per byte is a few
nanoseconds and no Python object is made per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that is worked on at once. A longer document is still taken whole.
CHUNK_BYTES = 4 << 20

# Ranges of more bytes than this can share a RangeHash if they are regular enough.
LONG_BYTES = 256

# Words are runs of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# Byte values are replaced by random numbers before hashing.
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``limit`` bytes of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        total = np.concatenate(([0], np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(total, total[start] + limit, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the bounds of each row in them (null: empty)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def rows_of(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The row that each byte position lies in."""
    return np.searchsorted(bounds, positions, side="right") - 1


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word, in order."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    word = ~_IS_SPACE[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[bounds] = True
    before = np.concatenate(([False], word[:-1])) & ~first[:-1]
    after = np.concatenate((word[1:], [False])) & ~first[1:]
    starts = np.flatnonzero(word & ~before)
    return starts, np.flatnonzero(word & ~after) + 1, rows_of(starts, bounds)


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each row's range."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RangeHash:
    """64-bit hashes of any ranges of a sequence, each in constant time.

    Equal ranges have equal hashes wherever they stand, in any process.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        codes = _BYTE_CODES[values] if values.dtype == np.uint8 else mix(values.astype(np.uint64) + _BASE)
        powers = np.full(n + 1, _BASE)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self._shift = np.full(n + 1, _BASE_INVERSE)
        self._shift[0] = 1
        np.multiply.accumulate(self._shift, out=self._shift)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(codes * powers[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._shift[starts])

    def sliding(self, length: int) -> np.ndarray:
        """Hashes of all ranges of one length, by start."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:n]) * self._shift[:n])


def whole_hashes(data: np.ndarray, hashes: RangeHash, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of whole words or lines; long ones are hashed byte by byte."""
    digests = hashes(starts, ends)
    for k in np.flatnonzero(ends - starts > LONG_BYTES):
        digests[k] = int.from_bytes(hashlib.blake2b(data[starts[k]:ends[k]], digest_size=8).digest(), "little")
    return digests


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in at least one of the given ranges."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0
