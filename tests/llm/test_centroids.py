"""Clusters against measuring every vector in every round."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from shelfwise.llm import centroids as module
from shelfwise.llm.centroids import Block, cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string, distance string"


def brute(rows, clusters, rounds, dimensions, scale=64):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    by_hash = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in by_hash[:clusters]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min(range(len(centres)), key=lambda c: (square(v, centres[c]), c))
    for _ in range(rounds):
        groups = [[] for _ in centres]
        for _, v in kept:
            groups[nearest(v)].append(v)
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    found = [(i, nearest(v), square(v, centres[nearest(v)])) for i, v in kept]
    sums = [sum(d for _, c, d in found if c == own) for own in range(len(centres))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted(((i, c, d, sums[c], sum(sums), digest[c]) for i, c, d in found), key=str)


@pytest.mark.parametrize("rounds,spread,scale", [(0, 1.0, 64), (3, 0.2, 64), (6, 2.0, 3), (4, 1e5, 64)])
def test_equals_measuring_all(spark, monkeypatch, rounds, spread, scale):
    monkeypatch.setattr(module, "BLOCK_VECTORS", 50)
    rng = np.random.default_rng(rounds)
    centres = rng.normal(size=(9, 5)) * spread * 3
    rows = [(i, (centres[i % 9] + spread * rng.normal(size=5)).tolist()) for i in range(600)] + [(1000 + i, centres[0].tolist()) for i in range(200)]
    got = cluster_vectors(spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA), 7, rounds, 5, scale).collect()
    assert sorted(map(tuple, got), key=str) == brute(rows, 7, rounds, 5, scale)


def test_odd_rows(spark):
    rows = [(1, [0.5, 1.0]), (1, [0.5, 1.0]), (None, [0.5, -1.0]), (2, None), (3, []), (4, [1.0]), (5, [None, 1.0]), (6, [math.nan, 1.0]), (7, [math.inf, 1.0])]
    frame = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)
    got = cluster_vectors(frame, 16, 3, 2)
    assert sorted(map(tuple, got.collect()), key=str) == brute(rows, 16, 3, 2) and len(brute(rows, 16, 3, 2)) == 3
    none = cluster_vectors(frame.limit(0))
    assert none.count() == 0 and none.dtypes == got.dtypes
    assert cluster_vectors(spark.createDataFrame([(1, [1e300, 0.0], "", ""), (2, [1e3, 0.0], "", "")], SCHEMA), dimensions=2).count() == 1


def test_only_expired_gaps_are_measured(monkeypatch):
    near, far = np.array([[0, 1], [0, 2], [9, 9], [5, 6]]), np.array([[0, 0], [10, 10]])
    block = Block([1, 2, 3, 4], near, [[], []])
    block.reassign(far, np.zeros(2), new=True)
    measured = []
    plain = module.distances
    monkeypatch.setattr(module, "distances", lambda v, c: measured.append(v.tolist()) or plain(v, c))
    block.reassign(np.array([[0, 0], [11, 11]]), np.array([2 ** 0.5, 2 ** 0.5]))
    assert measured == [[[5, 6]]]
