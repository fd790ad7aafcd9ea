"""Counts and saved ids equal those of the tokenizers library on whole texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfwise.llm.token_counts import count_tokens
from shelfwise.llm.token_files import read_token_files, write_token_files
from shelfwise.llm.tokenizing import encoder, tokenizer_file

SCHEMA = "doc_id long, text string, n_tokens string, digest string, segment string"
#: Made up to meet every rule by which the tokenizers split: spaces of all kinds, marks, contractions.
BITS = [" ", "  ", "\n", "\r\n", "\t", " ", "　", " ", "\u0085", "\x1c", "a", "é", "”", "ß1", "'s", "don't",
        "<|endoftext|>", "12", "..", "中文", "😀", "​", "\x7f", "'", " the", " of", "×", "÷", ".", ",", "à.", "b,"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ["".join(rng.choice(BITS) for _ in range(rng.randrange(40))) for _ in range(400)] + [None, "", "long one " * 40000]


def plain_ids(name, texts):
    coder = Tokenizer.from_str(tokenizer_file(name=name))
    return [e.ids for e in coder.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_encode_like_whole_texts(texts, name):
    got = []
    for ids, counts in encoder(tokenizer_file(name=name)).encode(pa.array(texts)):
        got += [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert got == plain_ids(name, texts)


def test_only_new_texts_are_encoded(spark, texts, tmp_path):
    want = [len(x) for x in plain_ids("byte_bpe_50k.json", texts)]
    rows = [(i, t, None, "x", "y") for i, t in enumerate(texts)] + [(None, "a b", "", "", ""), (1, texts[1], "", "", "")]
    want += [2, want[1]]
    cached = lambda: spark.read.parquet(f"{tmp_path}/*").count()
    for part in (rows[:100], rows, rows):
        got = count_tokens(spark.createDataFrame(part, SCHEMA), tokenizer_file(), str(tmp_path)).collect()
        assert sorted(map(str, got)) == sorted(
            f"Row(doc_id={r[0]}, n_bytes={len((r[1] or '').encode())}, n_tokens={n})" for r, n in zip(part, want))
        # One stored count for each text, but for the row that repeats both id and text.
        assert cached() - len({r[1] or "" for r in part}) in (0, 1)


def test_files_hold_all_ids_in_document_order(spark, texts, tmp_path):
    rows = [(i * 7919 % 1009 - 500, t) for i, t in enumerate(texts)] + [(None, "a b"), (None, None)]
    ids = plain_ids("byte_bpe_50k.json", [t for _, t in rows])
    frame = spark.createDataFrame([(*r, None, "x", "y") for r in rows], SCHEMA)
    got = read_token_files(spark, write_token_files(frame, str(tmp_path / "ids"), tokenizer_file())).collect()
    start, want = 0, []
    key = lambda x: (x[0][0] is not None, x[0][0] or 0, x[0][1] is not None)
    for (doc, _), found in sorted(zip(rows, ids), key=key):
        found = np.array(found + [2], dtype="<u4")
        want.append((doc, start, len(found), zlib.crc32(found.tobytes())))
        start += len(found)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert count_tokens(none, tokenizer_file(), str(tmp_path / "c")).count() == 0
    assert read_token_files(spark, write_token_files(none, str(tmp_path / "f"), tokenizer_file())).count() == 0
