"""Words and word shingles of many texts at once, hashed from their UTF-8 bytes with NumPy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z. Words get 64-bit hashes, so two different words are taken for equal
about once in 10^19 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)

IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit integers over all output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, b, np.uint64)]))
                 for b in (_BASE, inverse))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an array of texts (null: empty) into runs of about ``size`` bytes.

    Yields the number of the first text, all bytes of the run, and where each text begins in them
    with the end added. A longer text stands alone and stays whole.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def word_bounds(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word, and how many words stand before each text's begin."""
    inside = IS_WORD[data]
    opens, closes = inside.copy(), inside.copy()
    edge = at[(at > 0) & (at < len(data))]
    cut = np.zeros(len(data) + 1, bool)
    cut[edge] = True
    opens[1:] &= ~inside[:-1] | cut[1:-1]
    closes[:-1] &= ~inside[1:] | cut[1:-1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return begin, end, np.searchsorted(begin, at)


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    size = max(len(data), SLICE_BYTES) + 1
    power, inverse = _powers(1 << (size - 1).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=total[1:])
    return mix((total[end] - total[begin]) * inverse[begin])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingle hashes.

    A text of fewer words than a shingle has gives one hash for its whole word sequence; one without
    words gives none.
    """
    step = np.uint64(0xD6E8FEB86659FD93)
    for _, data, at in slices(texts):
        begin, end, before = word_bounds(data, at)
        words = word_hashes(data, begin, end)
        if len(words) >= SHINGLE_WORDS:
            n = len(words) - SHINGLE_WORDS + 1
            runs = words[:n].copy()
            for k in range(1, SHINGLE_WORDS):
                runs *= step
                runs += words[k:k + n]
            runs = mix(runs)
        for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                found = np.sort(runs[a:b - SHINGLE_WORDS + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif b > a:
                whole = np.uint64(b - a)
                for w in words[a:b]:
                    whole = np.uint64((int(whole) * int(step) + int(w)) & 0xFFFFFFFFFFFFFFFF)
                yield mix(np.array([whole]))
            else:
                yield words[:0]
