"""Hashes of the words of many texts at once.

Works on the UTF-8 buffer of an Arrow string column, so a batch of documents is
cut into words and hashed by a few vector operations, without a Python object
per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; bounds the temporary arrays, not the text.
BLOCK = 1 << 18
MULTIPLIER = 0x9E3779B97F4A7C17
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """SplitMix64 finalizer: spreads every input bit over all 64 output bits."""
    x = values.astype(np.uint64, copy=True)
    x += GOLDEN
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _letters(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes)


@lru_cache(maxsize=2)
def _powers(length: int, inverse: bool) -> np.ndarray:
    factor = pow(MULTIPLIER, -1, 1 << 64) if inverse else MULTIPLIER
    steps = np.full(length, factor, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def byte_class(chars: bytes) -> np.ndarray:
    """Lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


def text_slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows holding about `max_bytes` of text (one row at least), as
    (first row, UTF-8 bytes, text bounds within them). A null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + max_bytes, "right")) - 1)
        yield first, raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each text's first word
    (with the number of words at the end). No word crosses from text to text."""
    inside = ~separators[data]
    texts = bounds[:-1][np.diff(bounds) > 0]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[texts] = inside[texts]
    closes[texts[1:] - 1] = inside[texts[1:] - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word's bytes; `lower` folds A-Z only."""
    out = np.empty(len(starts), np.uint64)
    letters, w = _letters(lower), 0
    while w < len(starts):
        stop = max(w + 1, int(np.searchsorted(starts, starts[w] + BLOCK)))
        base, size = starts[w], int(ends[stop - 1] - starts[w])
        length = max(2 * BLOCK, 1 << size.bit_length())
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(letters[data[base : base + size]] * _powers(length, False)[:size], out=sums[1:])
        a, b = starts[w:stop] - base, ends[w:stop] - base
        out[w:stop] = (sums[b] - sums[a]) * _powers(length, True)[a] + (b - a).astype(np.uint64)
        w = stop
    return mix(out)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of `size` neighbouring words; a shorter text is one run."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(MULTIPLIER) + words[i : len(words) - size + 1 + i]
    return mix(total)
