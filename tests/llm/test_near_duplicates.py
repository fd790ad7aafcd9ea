"""Groups of near copies equal those of comparing every pair of texts."""

from __future__ import annotations

import random
import re

import pytest

from shelfwise.llm.components import connected_components
from shelfwise.llm.near_duplicates import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, n_shingles string, kept string"


def shingles(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + size]) for i in range(max(len(found) - size + 1, min(1, len(found))))}


def brute(docs, size, percent):
    sets = [(d, shingles(t, size)) for d, t in docs]
    root = {d: d for d, _ in docs}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, x) in enumerate(sets):
        for b, y in sets[i + 1:]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                lo, hi = sorted((find(a), find(b)))
                root[hi] = lo
    return {(d, len(s), find(d)) for d, s in sets}


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyz") + rng.choice("äöü")
    docs = []
    for _ in range(40):
        base = [word() for _ in range(rng.randrange(3, 250))]
        for _ in range(rng.randrange(1, 9)):
            docs.append(" ".join(base))
            # A drifting chain: first and last version need not be similar.
            for _ in range(max(1, len(base) // 60)):
                base[rng.randrange(len(base))] = word().upper()
    docs += [None, "", " \n", "One", "one", "two words", "TWO\twords", "long text " * 20000]
    order = list(range(len(docs)))
    rng.shuffle(order)
    return list(zip(order, docs))


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_matches_all_pairs(spark, docs, size, percent):
    got = near_duplicates(spark.createDataFrame([(*d, None, "x") for d in docs], SCHEMA), size, percent).collect()
    assert len(got) == len(docs)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == brute(docs, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_one_of_each_group_stays(spark, docs):
    rows = docs + docs[:30] + [(None, docs[0][1]), (None, None)]
    frame = spark.createDataFrame([(*d, None, "x") for d in rows], SCHEMA)
    left = drop_near_duplicates(frame)
    assert left.columns == frame.columns
    want = [d for d, _, c in brute(docs, 5, 80) if d == c] + [None, None]
    assert sorted((r.doc_id for r in left.collect()), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    assert drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i * 7 % 101, (i + 1) * 7 % 101) for i in range(100)] + [(200, 300), (300, 200), (5, 5), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(chain, "x long, y long")).collect())
    assert got == {**dict.fromkeys(range(101), 0), 200: 200, 300: 200}
