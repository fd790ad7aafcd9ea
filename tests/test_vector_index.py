"""Neighbours from a saved index against comparing all vectors."""

from __future__ import annotations

import math
import os
import tempfile
from collections import defaultdict

import numpy as np
import pytest

from shelfwise.operators import vector_index
from shelfwise.operators.vector_index import build_index, search_index
from shelfwise.plans.text import embedding_index_search


def check(rows, got, k, probes=None, share=0.95):
    """Every similarity is exact and at least ``share`` of the neighbours are true ones."""
    ids = np.array([i for i, _ in rows])
    unit = np.array([np.array(v, dtype=np.float64) / np.linalg.norm(v) for _, v in rows])
    asked = rows if probes is None else probes
    right = total = 0
    where, of_probe = {n: at for at, n in enumerate(ids.tolist())}, defaultdict(list)
    for r in got:
        of_probe[r.probe_id].append((r.rank, r[2], r.similarity))
    for i, v in asked:
        near = unit @ (np.array(v, dtype=np.float64) / np.linalg.norm(v))
        near[ids == i] = -2
        last = np.sort(near)[-min(k, (near > -2).sum())]
        own = sorted(of_probe[i])
        assert [rank for rank, _, _ in own] == list(range(1, min(k, (near > -2).sum()) + 1))
        assert len({n for _, n, _ in own}) == len(own) and i not in {n for _, n, _ in own}
        assert own == sorted(own, key=lambda r: (-r[2], r[1]))
        for _, n, similarity in own:
            assert abs(similarity - near[where[n]]) <= 1e-5
            right += similarity >= last - 1e-5
            total += 1
    assert right >= share * total


@pytest.mark.parametrize("groups,block", [(1, 8000), (40, 150)])
def test_most_neighbours_are_found(spark, monkeypatch, groups, block):
    monkeypatch.setattr(vector_index, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_index, "BLOCK_SEARCHES", 4 * block)
    rng = np.random.default_rng(groups)
    centres = 3 * rng.normal(size=(groups, 24))
    rows = [(i, (centres[i % groups] + rng.normal(size=24)).astype(np.float32).tolist()) for i in range(3000)]
    rows += [(5000 + i, rows[7][1]) for i in range(30)]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    build_index(spark.createDataFrame(rows, "n long, v array<float>"), "n", "v", path, 5)
    check(rows, search_index(spark, path, k=5).collect(), 5)
    lists = spark.read.parquet(f"{path}/lists/version=1").first()
    assert groups == 1 or lists.visited < 20
    probes = [(-1, rows[3][1]), (4, rows[4][1])]
    found = search_index(spark, path, spark.createDataFrame(probes, "id long, vector array<double>"), 8).collect()
    check(rows, found, 8, probes, 0.8)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 2.0]), (4, [1e-300, 0.0]), (5, [1.0, 0.0, 0.0]), (6, [2.0, 0.0, 0.0])]
    odd = [(7, None), (8, []), (9, [0.0, 0.0]), (10, [None, 1.0]), (11, [math.nan, 1.0]), (12, [math.inf, 1.0]), (None, [1.0, 1.0]), (13, [1.0])]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    build_index(spark.createDataFrame(rows + odd, "n long, v array<double>"), "n", "v", path)
    got = {(r.probe_id, r.rank): (r.id, round(r.similarity, 5)) for r in search_index(spark, path).collect()}
    half = round(0.5 ** 0.5, 5)
    assert got == {(1, 1): (4, 1), (1, 2): (2, half), (1, 3): (3, 0), (2, 1): (1, half), (2, 2): (3, half), (2, 3): (4, half),
                   (3, 1): (2, half), (3, 2): (1, 0), (3, 3): (4, 0), (4, 1): (1, 1), (4, 2): (2, half), (4, 3): (3, 0), (5, 1): (6, 1), (6, 1): (5, 1)}
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    build_index(spark.createDataFrame([], "n long, v array<double>"), "n", "v", empty)
    assert search_index(spark, empty).count() == 0
    with pytest.raises(FileNotFoundError):
        search_index(spark, path + "/none")


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_embeddings(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()]
    check(rows, embedding_index_search(spark, data_dir).collect(), 10)
