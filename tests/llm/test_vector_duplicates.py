"""Links and groups against comparing every pair of vectors."""

from __future__ import annotations

import numpy as np
import pytest

from shelfwise.llm import vector_duplicates as module
from shelfwise.llm.vector_duplicates import vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, node string, leaf string"


def brute(rows, similarity=0.9):
    """``{vec_id: (links, component)}``."""
    good = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v in rows
            if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links = {i: 0 for i, _ in rows}
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for size in {len(v) for _, v in good}:
        ids = [i for i, v in good if len(v) == size]
        unit = np.array([v / np.linalg.norm(v) for _, v in good if len(v) == size])
        for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= similarity, 1))):
            links[ids[a]] += 1
            links[ids[b]] += 1
            lo, hi = sorted((find(ids[a]), find(ids[b])))
            root[hi] = lo
    return {i: (links[i], find(i)) for i, _ in rows}


def make(seed, groups, noise):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, 32))
    vectors = [c + noise * rng.normal(size=32) for c in centres for _ in range(rng.integers(1, 9))]
    vectors += [vectors[0]] * 40 + [vectors[5] * 3]
    ids = rng.permutation(len(vectors)).tolist()
    return [(i, v.astype(np.float32).tolist()) for i, v in zip(ids, vectors)]


def test_a_single_leaf_finds_every_link(spark):
    rows = make(1, 60, 0.3)
    n = len(rows)
    rows += [(n, None), (n + 1, []), (n + 2, [0.0] * 32), (n + 3, [1.0, None]), (n + 4, [float("nan")] * 32), (n + 5, [float("inf"), 1.0]),
             (n + 6, [1.0, 2.0]), (n + 7, [1.0, 2.0]), (n + 8, [1e-30] * 32), (n + 9, [1e30] * 32)]
    got = vector_duplicates(spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == brute(rows)
    assert len(got) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in got)


@pytest.mark.parametrize("block", [3000, 40])
def test_recall_over_many_leaves(spark, monkeypatch, block):
    monkeypatch.setattr(module, "LEAF_VECTORS", 40)
    monkeypatch.setattr(module, "BLOCK_VECTORS", block)
    rows = make(2, 300, 0.25)
    got = vector_duplicates(spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)).collect()
    want = brute(rows)
    assert all(r.n_links <= want[r.vec_id][0] for r in got)
    assert sum(r.n_links for r in got) >= 0.97 * sum(n for n, _ in want.values())
    assert np.mean([r.component_id == want[r.vec_id][1] for r in got]) >= 0.97


def near_copies(seed, n):
    """Unit vectors, a third of them in one cluster of near copies, and that third's size."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n, 32))
    vectors[:n // 3] = vectors[0] + 0.1 * rng.normal(size=(n // 3, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True), n // 3


def test_near_copies_are_not_copied_down_every_branch():
    vectors, near = near_copies(3, 12_000)
    row, leaf = module.Forest.fit(vectors, 7, 0.9).leaves(vectors)
    assert np.bincount(row)[:near].mean() <= 3 * module.TREES
    assert np.unique(leaf, return_counts=True)[1].max() <= 2 * near


def test_copies_do_not_grow_with_the_depth_of_the_trees():
    vectors = np.random.default_rng(5).normal(size=(20_000, 32))
    vectors[10_000:12_000] = vectors[:2000] + 0.25 * vectors[10_000:12_000]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = np.flatnonzero((vectors[:2000] * vectors[10_000:12_000]).sum(axis=1) >= 0.9)
    for levels in (5, 9):
        row, leaf = module.Forest.fit(vectors, levels, 0.9).leaves(vectors)
        assert np.bincount(row).max() <= module.TREES * module.TREE_COPIES
        own = np.split(leaf[np.argsort(row, kind="stable")], np.cumsum(np.bincount(row))[:-1])
        assert np.mean([len(np.intersect1d(own[i], own[i + 10_000])) > 0 for i in linked]) >= 0.99


@pytest.mark.parametrize("spread", [0.1, 0.2, 0.3])
def test_crowds_are_counted_without_comparing_their_members(spark, monkeypatch, spread):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(900, 32))
    for a in (0, 300):
        vectors[a:a + 300] = vectors[a] + spread * rng.normal(size=(300, 32))
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    if spread == 0.1:
        def outside(leaf, first, second, unit, *rest):
            assert (unit[first] @ unit[second].T >= 0.95).mean() < 0.1, "compares members of a crowd"
            return links(leaf, first, second, unit, *rest)
        links = module._links
        monkeypatch.setattr(module, "_links", outside)
    got = vector_duplicates(spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == brute(rows)


def test_a_task_gets_two_blocks_of_a_large_leaf(spark, monkeypatch):
    links = module._links

    def bounded(leaf, *rest):
        assert len(rest[-2]) <= 2 * 150, "more than two blocks"
        return links(leaf, *rest)

    monkeypatch.setattr(module, "_links", bounded)
    monkeypatch.setattr(module, "LEAF_VECTORS", 100)
    monkeypatch.setattr(module, "BLOCK_VECTORS", 100)
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(near_copies(4, 1500)[0])]
    got = vector_duplicates(spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == brute(rows)


def test_rows_without_id_and_empty_table(spark):
    got = vector_duplicates(spark.createDataFrame([(None, [1.0, 2.0], "", ""), (3, [1.0, 2.0], "", "")], SCHEMA)).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in got} == {(None, 0, None, True), (3, 0, 3, True)}
    assert vector_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
