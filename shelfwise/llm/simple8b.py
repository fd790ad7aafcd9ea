"""Simple-8b coding of unsigned integers in 64-bit words.

The top four bits of a word select how many values it packs and how wide each
one is; the other 60 bits hold the values, the first one lowest. Values are
coded in blocks of :data:`BLOCK` that start at a known word, so blocks can be
decoded on their own and all at once. A value of more than 60 bits is written as
an escape word followed by the plain value.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Values in a word by selector; selector 0 is the escape, 1 is unused.
COUNTS = np.array([1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
#: Bits of each value by selector.
WIDTHS = np.array([64, 0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_PAD = 60
_SMALL = np.array([v.bit_length() for v in range(1 << 16)], dtype=np.uint8)


def bit_widths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs (0 for 0)."""
    if len(values) and int(values.max()) < len(_SMALL):
        return _SMALL[values]
    widths = np.zeros(len(values), dtype=np.uint8)
    for bit in range(int(values.max()).bit_length() if len(values) else 0):
        widths += values >= np.uint64(1 << bit)
    return widths


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(words, first word of each block)``; the second has one entry more than blocks."""
    n = len(values)
    blocks = -(-n // BLOCK)
    padded = np.zeros((blocks, BLOCK + _PAD), dtype=np.uint64)
    whole = np.zeros(blocks * BLOCK, dtype=np.uint64)
    whole[:n] = values
    padded[:, :BLOCK] = whole.reshape(blocks, BLOCK)
    flat, width = padded.ravel(), bit_widths(padded.ravel())
    length = np.full(blocks, BLOCK)
    length[-1:] = n - (blocks - 1) * BLOCK
    # The selector of the fullest word that could begin at each value.
    widest, selector = width.copy(), np.full(len(width), 2, dtype=np.uint8)
    for s in range(3, 16):
        for k in range(COUNTS[s - 1], COUNTS[s]):
            np.maximum(widest[:-k], width[k:], out=widest[:-k])
        selector += widest <= WIDTHS[s]
    selector[width > 60] = 0
    row, at = np.arange(blocks), np.zeros(blocks, dtype=np.int64)
    chosen = np.zeros(len(flat), dtype=np.uint8)  # selector + 1 where a word begins
    while len(row):  # one word of every block per step
        first = row * (BLOCK + _PAD) + at
        chosen[first] = selector[first] + 1
        at = at + COUNTS[selector[first]]
        more = at < length[row]
        row, at = row[more], at[more]
    start = np.flatnonzero(chosen)
    selector = chosen[start].astype(np.int64) - 1
    size = 1 + (selector == 0)
    place = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), dtype=np.uint64)
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        if s == 0:
            words[place[mine] + 1] = flat[start[mine]]
            continue
        word = np.full(len(mine), int(s) << 60, dtype=np.uint64)
        for k in range(COUNTS[s]):
            word |= flat[start[mine] + k] << np.uint64(k * WIDTHS[s])
        words[place[mine]] = word
    firsts = np.searchsorted(start, np.arange(blocks) * (BLOCK + _PAD))
    return words, np.append(place[firsts], len(words))


def decode(words: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values of :func:`encode`."""
    blocks = len(first) - 1
    selector = (words >> np.uint64(60)).astype(np.int64)
    plain = np.zeros(len(words), dtype=bool)
    # A plain value follows an escape; it may itself look like one.
    zeros = np.flatnonzero(selector == 0)
    if len(zeros):
        last = -2
        for i in zeros.tolist():
            if i - 1 != last:
                plain[i + 1], last = True, i
    count = np.where(plain, 0, COUNTS[selector])
    ends = np.cumsum(count)
    block = np.repeat(np.arange(blocks), np.diff(first))
    before = (ends - count)[first[:-1]] if blocks else ends[:0]
    place = ends - count - before[block] + block * (BLOCK + _PAD)
    out = np.zeros(blocks * (BLOCK + _PAD), dtype=np.uint64)
    for s in np.unique(selector[~plain]):
        mine = np.flatnonzero((selector == s) & ~plain)
        if s == 0:
            out[place[mine]] = words[mine + 1]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            out[place[mine] + k] = words[mine] >> np.uint64(k * WIDTHS[s]) & mask
    return out.reshape(blocks, BLOCK + _PAD)[:, :BLOCK].ravel()[:n]
