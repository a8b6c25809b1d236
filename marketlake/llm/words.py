"""Vectorised word hashing over Arrow string columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. These six never occur inside a multi-byte UTF-8
character, so the scan works on raw bytes and touches no Python string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
SLICE_BYTES = 1 << 21

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(WHITE_SPACE)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Hashes of all words of some rows; row ``i`` owns ``offsets[i]:offsets[i + 1]``.

    ``starts`` are the words' places in ``data``, the bytes of all rows.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    data: np.ndarray

    def text(self, which: np.ndarray) -> list[bytes]:
        """The bytes of the given words."""
        after = np.append(self.starts, len(self.data))[which + 1]
        raw = self.data.tobytes()
        return [raw[a:b].rstrip(WHITE_SPACE) for a, b in zip(self.starts[which].tolist(), after.tolist(), strict=True)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``max_bytes`` of text each; a longer text stands alone."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield start, stop
        start = stop


def word_hashes(column: pa.Array, lower: bool = True) -> Words:
    """Hash every word of every row; null and blank texts have no words.

    ``lower`` folds A-Z to a-z first. Equal words have equal hashes; two
    different words share one with a chance of about 2**-64.
    """
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    first, last = int(bounds[0]), int(bounds[-1])
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[first:last]
    none = Words(np.empty(0, np.uint64), np.zeros(len(column) + 1, np.int64), np.empty(0, np.int64), data)
    if first == last:
        return none
    rows = bounds - first
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = rows[:-1][rows[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return none
    place = np.arange(len(data), dtype=np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    lead = int(starts[0])
    place[lead:] -= np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    values = _BYTE_VALUE[_LOWER[data] if lower else data]
    values[lead:] *= powers[place[lead:]]
    values[~inside] = 0
    hashes = mix(np.add.reduceat(values, starts))
    return Words(hashes, np.searchsorted(starts, rows).astype(np.int64), starts, data)


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter non-empty text is one run."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = mix(total * _BASE + words[i : i + count])
    return total
