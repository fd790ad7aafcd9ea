"""Token ids of Arrow text columns by a ``tokenizers`` file, each chunk encoded once.

Byte-level tokenizers split words off first: no token holds a visible character
and the white space after it, or a letter and the punctuation after it. Texts
are cut at such places, and the ids of a text are those of its chunks in a row.
Each task keeps the ids of the chunks it has met, so that the library encodes
only new ones.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfwise.llm.textbytes import hash_spans, mix, text_slices

#: Chunks remembered by a task before it starts afresh; the table has two places for each.
MEMORY_CHUNKS = 1 << 20
_EMPTY = np.uint64(0)
_MARKS = np.isin(np.arange(256), list(b'.,;:!?)"'))
#: A chunk that is one word by every byte-level split: letters up to U+00FF, maybe after a space.
_WORD = re.compile(rb" ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+")
#: Byte-level models write printable Latin-1 bytes as themselves and the others from U+0100 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_WRITTEN = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTED)))}
_LETTERS = np.isin(np.arange(256), list(range(65, 91)) + list(range(97, 123)))


def tokenizer_file(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file, by default ``name`` in the folder that
    ``TOKENIZER_DIR`` names. Tasks get the content, not the path."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokenizer_version(content: str) -> str:
    return hashlib.sha256(content.encode("utf-8")).hexdigest()


class ChunkEncoder:
    """Encodes texts with one tokenizer, without begin, end or added special tokens."""

    def __init__(self, content: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(content)
        split = settings.get("pre_tokenizer") or {}
        #: Only byte-level tokenizers can be fed chunk by chunk; others get whole texts.
        self.by_chunk = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and not settings.get("normalizer"))
        self._forget()

    def _forget(self) -> None:
        places = MEMORY_CHUNKS * 2
        self.shift = np.uint64(64 - places.bit_length() + 1)
        self.keys = np.zeros(places + 4096, dtype=np.uint64)
        self.start = np.zeros(places + 4096, dtype=np.uint32)
        self.length = np.zeros(places + 4096, dtype=np.uint32)
        self.pool = np.zeros(MEMORY_CHUNKS, dtype=np.uint32)
        self.used = self.known = 0

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Place of every key in the table, -1 if it is not there."""
        place = (keys >> self.shift).astype(np.int64)
        at = self.keys[place]
        open_ = np.flatnonzero((at != keys) & (at != _EMPTY))
        while len(open_):
            place[open_] += 1
            at[open_] = now = self.keys[place[open_]]
            open_ = open_[(now != keys[open_]) & (now != _EMPTY)]
        place[at == _EMPTY] = -1
        return place

    def _encoded(self, chunks: list[bytes]) -> list[list[int]]:
        found: list = [None] * len(chunks)
        word, split = self.tokenizer.model.tokenize, []
        for i, chunk in enumerate(chunks):
            if self.by_chunk and _WORD.fullmatch(chunk):
                found[i] = [t.id for t in word(chunk.decode("latin-1").translate(_WRITTEN))]
            else:
                split.append(i)
        texts = [chunks[i].decode("utf-8") for i in split]
        for i, encoded in zip(split, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            found[i] = encoded.ids
        return found

    def _learn(self, keys: np.ndarray, chunks: list[bytes]) -> None:
        found = self._encoded(chunks)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for x in found for i in x), np.uint32, int(lengths.sum()))
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate((self.pool, np.zeros(max(len(self.pool), len(ids)), np.uint32)))
        self.pool[self.used:self.used + len(ids)] = ids
        starts = self.used + np.cumsum(lengths) - lengths
        self.used, self.known = self.used + len(ids), self.known + len(keys)
        place, open_ = (keys >> self.shift).astype(np.int64), np.arange(len(keys))
        while len(open_):
            free = open_[self.keys[place[open_]] == _EMPTY]
            self.keys[place[free]] = keys[free]
            mine = self.keys[place[open_]] == keys[open_]
            done = open_[mine]
            self.start[place[done]], self.length[place[done]] = starts[done], lengths[done]
            open_ = open_[~mine]
            place[open_] += 1

    def _places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> np.ndarray:
        place = self._find(keys)
        missing = np.flatnonzero(place < 0)
        if len(missing):
            fresh, first = np.unique(keys[missing], return_index=True)
            if self.known + len(fresh) > MEMORY_CHUNKS and self.known:
                self._forget()
                return self._places(data, starts, ends, keys)
            at, whole = missing[first], data.tobytes()
            self._learn(fresh, [whole[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            place[missing] = self._find(keys[missing])
        return place

    def encode(self, texts: pa.Array, with_ids: bool = True) -> Iterator[tuple[np.ndarray | None, np.ndarray]]:
        """Ids of runs of texts and the number of ids of each text in the run.

        Without ``with_ids`` only the numbers are made. NULL counts as empty.
        """
        for _, _, data, offsets in text_slices(texts):
            starts = _chunk_starts(data, offsets) if self.by_chunk else np.unique(offsets[:-1][np.diff(offsets) > 0])
            ends = np.append(starts[1:], len(data))
            keys = mix(hash_spans(data, starts, ends) + (ends - starts).view(np.uint64)) if len(starts) else starts.view(np.uint64)
            keys[keys == _EMPTY] = 1
            lengths, ids = np.zeros(len(starts), np.int64), []
            for a in range(0, len(starts), MEMORY_CHUNKS // 2):
                part = slice(a, a + MEMORY_CHUNKS // 2)
                place = self._places(data, starts[part], ends[part], keys[part])
                lengths[part] = size = self.length[place].astype(np.int64)
                if with_ids:
                    before = np.cumsum(size) - size
                    ids.append(self.pool[np.repeat(self.start[place] - before, size) + np.arange(size.sum())])
            sums = np.concatenate(([0], np.cumsum(lengths)))
            counts = np.diff(sums[np.searchsorted(starts, offsets)])
            yield (np.concatenate(ids) if ids else np.zeros(0, np.uint32)) if with_ids else None, counts


def _chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start of every text, every space or line break after a visible character
    and every punctuation mark after a letter."""
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    cut = np.zeros(len(data), dtype=bool)
    before = data[:-1]
    cut[1:] = ((data[1:] == 32) | (data[1:] == 10)) & (before > 32)
    # After a character that may be non-ASCII white space (U+0085, U+00A0, U+1680,
    # U+2000 to U+205F, U+3000), do not cut.
    wide = np.flatnonzero(cut[1:] & (before >= 128)) + 1
    lead, middle = data[np.maximum(wide - 3, 0)], data[np.maximum(wide - 2, 0)]
    maybe = (middle == 0xC2) | ((lead >= 0xE1) & (lead <= 0xE3) & np.isin(middle, (0x80, 0x81, 0x9A)))
    cut[wide[maybe]] = False
    # U+00C0 to U+00FF are letters but for two signs; so are ASCII letters.
    mark = np.flatnonzero(_MARKS[data[1:]] & (_LETTERS[before] | (before >= 128))) + 1
    last, lead = data[mark - 1], data[np.maximum(mark - 2, 0)]
    cut[mark[(last < 128) | ((lead == 0xC3) & (last != 0x97) & (last != 0xB7))]] = True
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


@functools.lru_cache(maxsize=2)
def encoder(content: str) -> ChunkEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return ChunkEncoder(content)
