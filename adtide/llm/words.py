"""Words of many texts at once, as flat numpy arrays.

Python loops over words are too slow for whole corpora.  These helpers find and hash all
words of an Arrow string column with a few array operations, some ten nanoseconds a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
MARK = np.zeros(256, bool)
MARK[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LONG_WORD = 256


class Words(NamedTuple):
    """``data[start[i]:end[i]]`` is word i; ``first[d]:first[d + 1]`` are the words of text d."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches to about ``size`` bytes of text each; one longer text stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), dtype=np.int64))
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's offset; null counts as empty."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def words(texts: pa.Array, lower: bool = True) -> Words:
    """Maximal runs without white space, A-Z in lower case unless told otherwise."""
    data, offsets = text_bytes(texts)
    size = len(data)
    solid = np.zeros(size + 1, bool)
    np.logical_not(SPACE[data], out=solid[:size])
    begins, stops = solid[:size].copy(), solid[:size] & ~solid[1:]
    begins[1:] &= ~solid[:size - 1] if size else False
    edges = offsets[1:-1]
    begins[edges[edges < size]] = solid[edges[edges < size]]
    inner = edges[edges > 0] - 1
    stops[inner] = solid[inner]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    padded = np.zeros(size + 8, np.uint8)
    padded[:size] = LOWER[data] if lower else data
    return Words(padded, start, end, np.searchsorted(start, offsets))


def _mix(h: np.ndarray) -> np.ndarray:
    h = h * MULTIPLIER
    return h ^ (h >> np.uint64(32))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of ``data``, which must end in eight spare bytes."""
    eight = np.ndarray((len(data) - 7,), np.uint64, data, strides=(1,))
    length = end - start
    mask = ~np.uint64(0) >> (np.uint64(8) * (8 - np.clip(length, 1, 8)).astype(np.uint64))
    h = _mix(_mix(length.astype(np.uint64) + MULTIPLIER) ^ np.where(length > 0, eight[start] & mask, 0))
    left = np.flatnonzero((length > 8) & (length <= LONG_WORD))
    done = 8
    while len(left):
        rest = length[left] - done
        mask = ~np.uint64(0) >> (np.uint64(8) * (8 - np.minimum(rest, 8)).astype(np.uint64))
        h[left] = _mix(h[left] ^ (eight[start[left] + done] & mask))
        left, done = left[rest > 8], done + 8
    for i in np.flatnonzero(length > LONG_WORD):
        h[i] = xxhash.xxh64_intdigest(data[start[i]:end[i]].tobytes())
    return _mix(h)


def trim(found: Words) -> Words:
    """Words without the ASCII punctuation around them; a word of punctuation alone becomes empty."""
    start, end = found.start.copy(), found.end.copy()
    for side, step, offset in ((start, 1, 0), (end, -1, -1)):
        left = np.arange(len(side))
        while len(left := left[(start[left] < end[left]) & MARK[found.data[side[left] + offset]]]):
            side[left] += step
    return found._replace(start=start, end=end)
