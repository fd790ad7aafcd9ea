"""Held-out accuracy, and search results equal to comparing all examples."""

from __future__ import annotations

import os

import numpy as np
import pytest

from shelfwise.llm import toxicity as module
from shelfwise.llm.toxicity import NearestExamples, document_toxicity, fit_nearest_examples, score_toxicity

DOCS = "doc_id long, text string, score string, toxic string"


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in document_toxicity(spark, folder).collect() if r.held_out and r.doc_id in truth]
    toxic = np.array([truth[r.doc_id] for r in rows], dtype=bool)
    found = np.array([r.predicted for r in rows], dtype=bool)
    assert toxic.sum() > 50
    assert found[toxic].mean() >= 0.9 and found[~toxic].mean() <= 0.01


def test_scores_are_calibrated(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in document_toxicity(spark, folder).collect() if r.held_out and truth.get(r.doc_id) in (0, 1)]
    score, toxic = np.array([r.score for r in rows]), np.array([truth[r.doc_id] for r in rows])
    group = np.minimum((score * 5).astype(int), 4)
    gap = [abs(score[group == g].mean() - toxic[group == g].mean()) * (group == g).mean() for g in np.unique(group)]
    assert sum(gap) <= 0.05 and np.mean((score - toxic) ** 2) <= 0.02


@pytest.mark.parametrize("common", [0, 10, 512])
def test_search_equals_comparing_all(monkeypatch, common):
    monkeypatch.setattr(module, "COMMON_WORDS", common)
    rng = np.random.default_rng(6)
    idf = rng.uniform(1, 5, 40)
    vectors = []
    for _ in range(700):
        places = np.sort(rng.choice(40, rng.integers(1, 6), replace=False))
        vectors.append((places, rng.integers(1, 9, len(places))))
    model = NearestExamples(np.arange(40, dtype=np.uint64), idf, np.arange(700), np.ones(700), np.zeros(700), 0.1, 0.1)
    model.index(vectors)
    dense = np.zeros((700, 40))
    for row, (places, counts) in zip(dense, vectors):
        row[places] = model.vector(places, counts)
    for query in vectors[::20]:
        _, got = model.nearest(*query, model.common_cosines([query])[0])
        want = np.sort(dense[:, query[0]] @ model.vector(*query))[::-1][:15]
        assert np.allclose(got, want[want > 0])


def test_rare_words_count(spark):
    # Made-up texts; "vile" stands for common abuse, "zorbel" for rare abuse.
    texts = [(i, ("zorbel" if i < 24 else "vile") + f" thing {i}" if i % 4 == 0 else f"kind thing {i}") for i in range(200)]
    docs = spark.createDataFrame([(*t, "", None) for t in [*texts, (300, "zorbel"), (301, "kind")]], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, fit_nearest_examples(docs, labels)).collect()}
    assert got[300].score >= 0.5 and set(got[300].evidence) == set(range(0, 24, 4))
    assert got[301].score < 0.5


def test_odd_rows(spark):
    # Made-up texts; the word "vile" stands for abuse.
    texts = [(i, f"you vile thing {i}" if i % 4 == 0 else f"a kind word {i}") for i in range(200)]
    texts += [(300, None), (301, ""), (302, "?!"), (None, "VILE"), (303, "so kind " * 60000 + "vile"), texts[0]]
    docs = spark.createDataFrame([(*t, "x", None) for t in texts], DOCS)
    labels = [(i, int(i % 4 == 0), None) for i in range(200)] + [(300, 1, ""), (301, None, ""), (None, 1, ""), (999, 1, ""), (4, 1, "")]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int, text string")
    got = score_toxicity(docs, fit_nearest_examples(docs, labels)).collect()
    assert len(got) == len(texts) and all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id for r in got if r.score >= 0.5} == {i for i in range(0, 200, 4)} | {None, 303}
    assert {r.doc_id for r in got if not r.evidence} == {300, 301, 302}  # those without any word
    none = docs.limit(0)
    assert score_toxicity(none, fit_nearest_examples(none, labels.limit(0))).count() == 0
    assert score_toxicity(docs, fit_nearest_examples(docs, labels.limit(0))).count() == len(texts)
    both = spark.createDataFrame([(1, 0), (1, 1)], "doc_id long, toxic int")  # no word tells the classes apart
    assert {r.score for r in score_toxicity(docs, fit_nearest_examples(docs, both)).collect()} == {0.5}
