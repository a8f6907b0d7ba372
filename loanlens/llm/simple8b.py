"""Simple-8b: unsigned integers packed into 64-bit words.

The top four bits of a word, its selector, say how many integers of which width the other 60 bits
hold. An integer of more than 60 bits is an escape: its word carries selector 0 and a position in a
list of raw 64-bit values behind the packed words. Integers are packed in blocks of ``BLOCK``, each
starting on a new word, so that blocks are packed and unpacked side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Integers per word and bits per integer, by selector; selector 0 is the escape, 1 is unused.
COUNTS = np.array([1, 0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def _bits(values: np.ndarray) -> np.ndarray:
    """How many bits each unsigned integer needs."""
    if values.max(initial=0) < 1 << 53:  # exact as floating point
        return np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    high = np.frexp((values >> np.uint64(32)).astype(np.float64))[1]
    low = np.frexp((values & np.uint64(0xFFFFFFFF)).astype(np.float64))[1]
    return np.where(high > 0, high + 32, low).astype(np.uint8)


def _selectors(bits: np.ndarray) -> np.ndarray:
    """For every position of padded blocks, the selector that packs most integers from there on."""
    fitting = np.zeros(bits.shape, np.uint8)  # a selector that fits implies that all later ones do
    widest = {1: bits}
    for span in (2, 4, 8, 16, 32):
        half = widest[span // 2]
        widest[span] = half.copy()
        np.maximum(half[:, :-(span // 2)], half[:, span // 2:], out=widest[span][:, :-(span // 2)])
    for selector in range(15, 1, -1):
        count, span = int(COUNTS[selector]), 1 << int(COUNTS[selector]).bit_length() - 1
        reach = widest[span].copy()
        if count > span:
            np.maximum(reach[:, :-(count - span)], widest[span][:, count - span:], out=reach[:, :-(count - span)])
        fitting += reach <= np.uint8(WIDTHS[selector])
    return (16 - fitting) % 16


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that hold ``values``, and the first word of each block."""
    n = len(values)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    blocks = -(-n // BLOCK)
    grid = np.zeros((blocks, BLOCK + 60), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[:n] = values
    grid[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    sizes = np.full(blocks, BLOCK)
    sizes[-1] = n - (blocks - 1) * BLOCK
    best = _selectors(_bits(grid))
    rows, at, steps = np.arange(blocks), np.zeros(blocks, np.int64), []
    while len(rows):
        chosen = best[rows, at]
        steps.append((rows, at, chosen))
        at = at + COUNTS[chosen]
        more = at < sizes[rows]
        rows, at = rows[more], at[more]
    rows, at, chosen = (np.concatenate(x) for x in zip(*steps))
    order = np.argsort(rows, kind="stable")
    rows, at, chosen = rows[order], at[order], chosen[order]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen):
        mine = np.flatnonzero(chosen == selector)
        if selector == 0:
            words[mine] = np.arange(len(mine), dtype=np.uint64)
            raw = grid[rows[mine], at[mine]]
            continue
        for k in range(COUNTS[selector]):
            words[mine] |= grid[rows[mine], at[mine] + k] << np.uint64(k * WIDTHS[selector])
    starts = np.searchsorted(rows, np.arange(blocks))
    return np.concatenate([words, raw]) if (chosen == 0).any() else words, starts


def decode(words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` integers behind ``encode``'s result."""
    if n == 0:
        return np.zeros(0, np.uint64)
    blocks = len(starts)
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    # Raw values stand behind the last block's words: that block ends where its integers do.
    tail = np.cumsum(COUNTS[selectors[starts[-1]:]])
    packed = int(starts[-1]) + int(np.searchsorted(tail, n - BLOCK * (blocks - 1))) + 1
    selectors = selectors[:packed]
    counts = COUNTS[selectors]
    before = np.cumsum(counts) - counts
    block = np.repeat(np.arange(blocks), np.diff(np.append(starts, packed)))
    at = before - before[starts][block] + block * (BLOCK + 60)
    out = np.zeros(blocks * (BLOCK + 60), np.uint64)
    payload = words[:packed] & np.uint64((1 << 60) - 1)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        if selector == 0:
            out[at[mine]] = words[packed + payload[mine].astype(np.int64)]
            continue
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector]):
            out[at[mine] + k] = (payload[mine] >> np.uint64(k * WIDTHS[selector])) & mask
    return out.reshape(blocks, BLOCK + 60)[:, :BLOCK].ravel()[:n]
