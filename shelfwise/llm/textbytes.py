"""Vectorised word and shingle hashing over the UTF-8 bytes of Arrow text columns.

Texts stay in the Arrow buffer that Spark hands to the task; numpy finds the
words of many texts at once. A word's 64-bit hash depends on its bytes only, so
equal words hash alike in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes worked on at once; numpy needs about 40 times this much memory.
SLICE_BYTES = 1 << 18

_MASK = (1 << 64) - 1
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, _MASK, 256, dtype=np.uint64, endpoint=True)
#: Odd multipliers that give each position inside a shingle its own weight.
_PLACES = np.random.default_rng(77).integers(1, _MASK, 64, dtype=np.uint64, endpoint=True) | np.uint64(1)

#: ASCII upper case to lower case; all other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that end at ASCII white space: space and \t \n \v \f \r.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of digits, lower-case letters and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = True
ALPHANUMERIC[0x61:0x7B] = True
ALPHANUMERIC[0x80:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Growing tables of powers of the hash multiplier and of its inverse."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = max(n + 1, SLICE_BYTES + 1)
            for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def release_memory() -> None:
    """Give back what Arrow keeps of past batches. Spark reuses a worker for later tasks,
    whose memory would come on top."""
    pa.default_memory_pool().release_unused()


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``max_bytes`` bytes.

    Yields ``(first row, end row, bytes, offsets)``; a single longer text makes
    a run of its own. NULL texts have no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=kind)[texts.offset:texts.offset + n + 1].astype(np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), n)
        yield row, end, whole[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every byte span ``codes[start:end]``."""
    up, down = _Powers.upto(len(codes))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[codes] * up[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, lower: bool = True
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of several texts: ``(hashes, starts, ends, first word of each text)``.

    The last array has one entry more than there are texts.
    """
    codes = LOWER[data] if lower else data
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[codes]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return hash_spans(codes, starts, ends), starts, ends, np.searchsorted(starts, offsets)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, across text borders too."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:n] * _PLACES[0]
    for place in range(1, size):
        total += words[place:place + n] * _PLACES[place % 64] + np.uint64(place)
    return mix(total)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, its distinct ``size``-word shingles as sorted 64-bit hashes.

    Words end at ASCII white space and A-Z is lower-cased. A text with fewer
    words has its whole sequence as one shingle; one without words has none.
    """
    for _, _, data, offsets in text_slices(texts):
        words, _, _, first = find_words(data, offsets, NOT_SPACE)
        hashes = windows(words, size)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                found = np.sort(hashes[a:b - size + 1])
                fresh = np.ones(len(found), dtype=bool)
                np.not_equal(found[1:], found[:-1], out=fresh[1:])
                yield found[fresh]
            elif b > a:
                yield windows(words[a:b], b - a)
            else:
                yield hashes[:0]
