"""Targets equal those of sharing out step by step; documents are taken near them."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shelfwise.llm.mixing import mix, mixture, source_targets

SCHEMA = "doc_id long, text string, source string, size string, target string"


def shared_out(sizes, weights, share, most):
    """Share out by weight; cut at the limit; share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), share * sum(sizes.values()), set(order)
    while left > 1e-9 and open_:
        total, excess = sum(weight[s] for s in open_), 0.0
        for s in list(open_):
            target[s] += left * weight[s] / total
            if target[s] >= most * sizes[s]:
                excess += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
        left = excess
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 1, 10, 500, 10_000]) + rng.randrange(100) for s in ["b", "a", "Z", "é", "", "zz", None]}
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    want = shared_out(sizes, (3, 1, 2), 1.5, 2)
    assert {r.source: pytest.approx(r.target, abs=1e-6) for r in got} == want


def test_documents_are_taken_near_the_target(spark):
    rng = random.Random(9)
    docs = [(i, " ".join("w" * rng.randrange(1, 40)), rng.choice(["a", "a", "a", "a", "b", "c", None]), "", "")
            for i in range(6000)]
    docs += [(6000, None, "a", "", ""), (6001, "", "d", "", ""), (None, "x\ty\n z", "a", "", ""), docs[0]]
    frame = spark.createDataFrame(docs, SCHEMA)
    rows = mixture(frame).collect()
    assert len(rows) == len(docs) and sorted(map(str, rows)) == sorted(map(str, mixture(frame.repartition(5)).collect()))
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    by_target = {}
    for r in rows:
        by_target.setdefault((r.source_size, r.target), []).append(r)
    for (size, target), own in by_target.items():
        assert sum(r.size for r in own) == size
        assert abs(sum(r.taken for r in own) - target) <= 0.05 * target
    mixed = mix(frame)
    assert mixed.columns == frame.columns
    taken = Counter(r.doc_id for r in mixed.where("length(text) > 0 AND doc_id > 0").collect())
    assert taken == {r.doc_id: r.taken // r.size for r in rows if r.taken and r.doc_id}


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixture(none).count() == 0 and mix(none).count() == 0
