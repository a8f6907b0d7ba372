"""Order MinHash: text fingerprints whose likeness follows edit distance, not just shared content.

Every run of ``GRAM`` code points is numbered by its occurrence, so repeats count apart. Each of
``SLOTS`` hash functions picks the two numbered runs with the smallest values, keeps them in text
order, and hashes the pair. Two texts agree in a slot when the same runs were picked and stand in the
same order, which moved or replaced text breaks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loanlens.llm.text_bytes import mix

GRAM = 8
SLOTS = 64
SLOT_DIGITS = 4
_CHUNK = 2048
_FACTORS = mix(np.arange(1, SLOTS + 1, dtype=np.uint64)).astype(np.uint32).reshape(SLOTS, 1) | np.uint32(1)
_ROWS = np.arange(SLOTS)
_SCRATCH = np.empty((SLOTS, _CHUNK), np.uint32)
_HALF = np.uint64(32)


def _numbered_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all occurrence-numbered runs of a text, and where each one begins."""
    runs = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    base = 0x9E3779B97F4A7C15
    span = 1
    while span < GRAM and len(runs) > span:  # runs of twice the length each time
        runs = runs[:-span] * np.uint64(pow(base, span, 1 << 64)) + runs[span:]
        span *= 2
    # Sorting hash and place together puts equal runs side by side, in text order.
    packed = np.sort((mix(runs) >> _HALF << _HALF) | np.arange(len(runs), dtype=np.uint64))
    grams, places = packed >> _HALF, packed & np.uint64(0xFFFFFFFF)
    fresh = np.concatenate([[True], grams[1:] != grams[:-1]])
    order = np.arange(len(grams))
    occurrence = order - np.maximum.accumulate(np.where(fresh, order, 0))
    return mix(grams + occurrence.astype(np.uint64) * np.uint64(base)).astype(np.uint32), places


def fingerprint(text: str | None) -> str:
    """The fingerprint of one whole text: ``SLOTS`` groups of hexadecimal digits.

    Null counts as empty. The empty text has an all-zero fingerprint, which no other text shares a
    slot with. A text shorter than one run counts as a single run.
    """
    if not text:
        return "0" * (SLOTS * SLOT_DIGITS)
    grams, places = _numbered_grams(text)
    values, where = [], []
    for at in range(0, len(grams), _CHUNK):
        part = grams[at:at + _CHUNK]
        hashed = np.multiply(part, _FACTORS, out=_SCRATCH[:, :len(part)])
        for _ in range(2):
            column = hashed.argmin(1)
            values.append(hashed[_ROWS, column])
            where.append(column + at)
            hashed[_ROWS, column] = np.iinfo(np.uint32).max
    where = np.stack(where, 1)
    if len(values) > 2:  # the two smallest of all chunks
        where = np.take_along_axis(where, np.argsort(np.stack(values, 1), axis=1, kind="stable")[:, :2], 1)
    if len(grams) == 1:
        where[:] = 0
    swap = places[where[:, 0]] > places[where[:, 1]]
    where[swap] = where[swap, ::-1]
    pair = mix(grams[where[:, 0]].astype(np.uint64) << _HALF | grams[where[:, 1]])
    return (pair % np.uint64(0xFFFF) + np.uint64(1)).astype(">u2").tobytes().hex()


@F.pandas_udf(StringType())
def text_fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Column form of ``fingerprint``."""
    for batch in texts:
        yield pd.Series([fingerprint(x) for x in batch], dtype=object)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal slots of two fingerprints, from 0 to 1; null where either is null."""
    equal = [(F.substring(a, k * SLOT_DIGITS + 1, SLOT_DIGITS) == F.substring(b, k * SLOT_DIGITS + 1, SLOT_DIGITS))
             .cast("int") for k in range(SLOTS)]
    total = equal[0]
    for x in equal[1:]:
        total = total + x
    return total / F.lit(float(SLOTS))
