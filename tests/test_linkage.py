"""Linked records against measuring every pair."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators.linkage import link_records, rarest_pieces, similar_texts
from shelfwise.plans.listings import catalog_record_linkage


def groups_of(pairs, ids):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: find(i) for i in ids}


def brute(spark, rows):
    """``{key: (group, size)}`` by measuring all pairs."""
    plain = {i: " ".join((t or "").lower().split()) for i, t in rows}
    frame = spark.createDataFrame([r for r in plain.items() if r[1]], "i long, t string")
    other = frame.select(F.col("i").alias("j"), F.col("t").alias("u"))
    pairs = frame.crossJoin(other).where("i < j AND levenshtein(t, u) <= greatest(length(t), length(u)) div 10").select("i", "j").collect()
    group = groups_of(map(tuple, pairs), plain)
    sizes = Counter(group.values())
    return {i: (g, sizes[g]) for i, g in group.items()}


def mistyped(rng, text):
    for _ in range(rng.randint(0, len(text) // 9)):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", rng.choice("abcé 𝄞"), text[i] + "x"]) + text[i + rng.randint(0, 1):]
    return text


def test_all_pairs_of_common_and_rare_words(spark):
    rng = random.Random(6)
    words = ["red", "blue", "pack", "of", "tea", "cup"] + ["".join(rng.choices("abcdefgh", k=6)) for _ in range(40)]
    titles = [" ".join(rng.choices(words[:6] if rng.random() < 0.5 else words, k=rng.randint(1, 11))) for _ in range(110)]
    rows = list(enumerate(mistyped(rng, t) for t in titles for _ in range(4)))
    rng.shuffle(rows)
    got = link_records(spark.createDataFrame(rows, "k long, t string"), "k", "t").collect()
    assert {r.k: (r.group_id, r.group_size) for r in got} == brute(spark, rows)


def test_odd_titles(spark):
    rows = [(1, None), (2, ""), (3, " \t"), (4, "Tea  Cup\n"), (5, "tea cup"), (6, "tea cups"), (7, "a" * 5000), (8, "a" * 4600), (9, "a" * 4400),
            (10, "ab" * 2000), (11, "0123456789"), (12, "012345678"), (13, "01234567")]
    got = link_records(spark.createDataFrame(rows, "listing_id long, title string"), "listing_id", "title").collect()
    assert {r.listing_id: (r.group_id, r.group_size) for r in got} == {
        1: (1, 1), 2: (2, 1), 3: (3, 1), 4: (4, 2), 5: (4, 2), 6: (6, 1), 7: (7, 3), 8: (7, 3), 9: (7, 3), 10: (10, 1), 11: (11, 2), 12: (11, 2), 13: (13, 1)}
    assert link_records(spark.createDataFrame([], "k long, t string"), "k", "t").count() == 0


def test_pieces_are_never_broadcast(spark):
    """All pieces of all texts are far more than the texts, however small those are."""
    texts = spark.createDataFrame([(1, "a red tea cup"), (2, "a red tea cap")], "id long, text string")
    plan = similar_texts(texts)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "piece" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_pieces_are_the_cheapest_that_fit():
    rng = np.random.default_rng(1)
    for _ in range(200):
        size, count = int(rng.integers(1, 4)), int(rng.integers(1, 4))
        cost = rng.integers(0, 9, int(rng.integers(count * size, 14)) - size + 1).astype(float)

        def cheapest(start, left):
            if not left:
                return 0
            return min((cost[s] + cheapest(s + size, left - 1) for s in range(start, len(cost))), default=float("inf"))

        starts = sorted(rarest_pieces(cost, size, count))
        assert all(b - a >= size for a, b in zip(starts, starts[1:])) and len(starts) == count
        assert sum(cost[starts]) == cheapest(0, count)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listings(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/listings.parquet").select("listing_id", "title").collect()]
    got = catalog_record_linkage(spark, data_dir).collect()
    assert len(got) == len(rows) and {r.listing_id: (r.group_id, r.group_size) for r in got} == brute(spark, rows)
