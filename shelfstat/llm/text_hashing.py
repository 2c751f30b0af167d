"""Hash the words and shingles of many texts at once with numpy.

Texts are taken as the bytes of an Arrow column. A word's 64-bit hash comes from prefix sums
over those bytes, so no word ever becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**64, 256, np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWERED_VALUES = _BYTE_VALUES[_LOWER]
_IS_GAP = np.zeros(256, bool)
_IS_GAP[[0x20, *range(0x09, 0x0E)]] = True

# Bytes of text hashed at a time; the arrays for it take some eighty times as much memory.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit changes about half of the output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> np.ndarray:
    steps = np.full(length, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, length: int) -> np.ndarray:
    """``base`` to the power 0, 1, ... modulo 2**64; at least ``length`` of them."""
    return _powers(base, 1 << max(16, int(length).bit_length()))


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any stretch of ``values``."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values))[: len(values)], out=total[1:])
    return total


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every stretch [start, end), wherever it lies."""
    return mix((prefix[ends] - prefix[starts]) * powers(_INVERSE, len(prefix))[starts])


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive texts of about ``SLICE_BYTES`` together; a longer text comes alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start, done = 0, 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield texts.slice(start, end - start)
        start, done = end, int(ends[end - 1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts; NULL is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of every text.

    Words are separated by space, tab, line feed, vertical tab, form feed and carriage return.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_IS_GAP[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (fresh | ~before))
    ends = np.flatnonzero(before & (fresh | ~inside))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z in lower case, and the number of the first word of every text."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(prefix_hashes(_LOWERED_VALUES[data]), starts, ends), first


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For every text, the ascending hashes of its distinct runs of ``width`` words.

    A text with fewer words has one shingle, all its words in order; one without words has none.
    """
    sets = []
    for part in slices(texts):
        words, first = word_hashes(part)
        prefix = prefix_hashes(words)
        starts = np.arange(max(0, len(words) - width + 1))
        runs = span_hashes(prefix, starts, starts + width)
        for start, end in zip(first[:-1], first[1:]):
            if end - start >= width:
                sets.append(np.unique(runs[start : end - width + 1]))
            elif end > start:
                sets.append(span_hashes(prefix, np.array([start]), np.array([end])))
            else:
                sets.append(np.zeros(0, np.uint64))
    return sets
