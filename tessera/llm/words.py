"""Words and word runs of many texts at once, hashed with numpy inside a task.

A word is a run of bytes other than the six ASCII white-space characters. Texts arrive as Arrow
arrays; their bytes are hashed without making a Python object for any word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed in one go; numpy needs about forty times as much memory for a moment.
SLICE_BYTES = 4 << 20

_random = np.random.Generator(np.random.PCG64(20_240_601))
_BYTE_VALUE = _random.integers(0, 2**64, 256, dtype=np.uint64)
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[65:91] = _BYTE_VALUE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = 0xD1342543DE82EF95


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; another salt gives an independent spread."""
    x = values + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``size`` bytes of ``column``, or one row.

    The column holds texts, or lists of 64-bit numbers.
    """
    for batch in batches:
        values = batch.column(column)
        sizes = pc.multiply(pc.list_value_length(values), 8) if pa.types.is_list(values.type) else pc.binary_length(values)
        sizes = pc.fill_null(sizes, 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit hash per word, and the number of words before each text and after the last.

    ``lower`` takes A-Z as a-z. A null text has no words.
    """
    flat = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(flat.buffers()[1], np.int64, len(flat) + 1, flat.offset * 8)
    if offsets[0] == offsets[-1]:
        return np.empty(0, np.uint64), np.zeros(len(flat) + 1, np.int64)
    data = np.frombuffer(flat.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    space = _IS_SPACE[data]
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = space[:-1]
    fresh[offsets] = True
    starts = np.flatnonzero(fresh[:-1] & ~space)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    stops = np.flatnonzero((fresh[1:] | np.append(space[1:], True)) & ~space) + 1
    sizes = stops - starts
    firsts = np.cumsum(sizes) - sizes
    letters = data[~space]
    weights = np.cumprod(np.full(sizes.max(), _BYTE_STEP))
    place = np.arange(len(letters)) - np.repeat(firsts, sizes)
    values = (_LOWER_VALUE if lower else _BYTE_VALUE)[letters] * weights[place]
    return mix(np.add.reduceat(values, firsts)), np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive words; item i covers words i to i+width-1."""
    def joined(left: np.ndarray, size: int, right: np.ndarray, more: int) -> np.ndarray:
        kept = max(0, len(right) - size)
        return left[:kept] * np.uint64(pow(_WORD_STEP, more, 2**64)) + right[size:]

    total, covered, part, size = None, 0, words, 1
    while True:
        if width & size:
            total = part if total is None else joined(total, covered, part, size)
            covered += size
        if size * 2 > width:
            return mix(total, width)
        part = joined(part, size, part, size)
        size *= 2


def run_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Which of the word runs lie within one text, as a mask over :func:`run_hashes`."""
    total = int(bounds[-1])
    inside = np.ones(max(0, total - width + 1), bool)
    for back in range(1, width):
        cut = bounds[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    return inside
