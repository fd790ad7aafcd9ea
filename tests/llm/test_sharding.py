"""Shards are near equal, hold whole groups of equal texts and number their rows."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np

from shelfwise.llm.sharding import pack, shard_documents

SCHEMA = "doc_id long, text string, shard string, size string"


def check(spark, docs, shards, spread):
    rows = shard_documents(spark.createDataFrame([(*d, "x", None) for d in docs], SCHEMA), shards).collect()
    text = dict(docs)
    assert sorted(r.doc_id for r in rows) == sorted(text)
    load, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        plain = (text[r.doc_id] or "").encode()
        assert r.size == len(plain) + 8 and r.text_crc32 == zlib.crc32(plain) and 0 <= r.shard < shards
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[text[r.doc_id]].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    fair = sum(load.values()) / shards
    assert max(abs(load[s] - fair) for s in range(shards)) <= spread * fair
    return homes


def test_near_equal_with_whole_groups(spark):
    rng = random.Random(2)
    docs = [(i, "".join(rng.choice("ab é") for _ in range(int(rng.paretovariate(1.2) * 60) % 9000))) for i in range(9000)]
    docs += [(9000 + i, "a copied text " * 9) for i in range(300)] + [(9500, None), (9501, ""), (9502, None)]
    homes = check(spark, docs, 8, 0.01)
    assert {len(h) for h in homes.values()} == {1}


def test_a_text_larger_than_a_shard_is_split(spark):
    docs = [(i, "hot " * 20) for i in range(3000)] + [(5000 + i, f"text {i} " * (i % 30)) for i in range(4000)]
    homes = check(spark, docs, 12, 0.02)
    assert len(homes.pop("hot " * 20)) > 1 and {len(h) for h in homes.values()} == {1}


def test_a_short_text_with_many_copies_stays_together(spark):
    docs = [(i, "short") for i in range(1500)] + [(5000 + i, f"text {i} " * (20 + i % 300)) for i in range(1500)]
    homes = check(spark, docs, 24, 0.01)
    assert {len(h) for h in homes.values()} == {1}


def test_bytes_tokens_and_rows_are_spread(spark):
    rng = random.Random(5)
    docs = [(i, " ".join("x" * rng.randint(1, 9) for _ in range(int(rng.paretovariate(1.3) * 9) % 700))) for i in range(20_000)]
    text, sums = dict(docs), defaultdict(lambda: np.zeros(3))
    for r in shard_documents(spark.createDataFrame([(*d, "x", None) for d in docs], SCHEMA), 8).collect():
        sums[r.shard] += [r.size, len(text[r.doc_id].split()), 1]
    loads = np.array(list(sums.values()))
    assert (np.abs(loads / loads.mean(axis=0) - 1).max(axis=0) <= [0.005, 0.05, 0.05]).all()


def test_largest_dot_product_wins():
    room = np.array([[0.5, 0.9, 0.1], [0.5, 0.1, 0.9]])
    assert pack(np.array([[0.0, 0.5, 0.0], [0.0, 0.0, 0.5], [0.1, 0.0, 0.2]]), room).tolist() == [0, 1, 1]


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], SCHEMA), 4).count() == 0
