"""Learned outputs (word vectors, PCA, trees) checked through invariants that
hold whatever the learned values are."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import regression, text as text_ops
from shelfwise.plans import encoding, models, text
from tests.oracle import duck_rows


def test_word_vectors_cover_exactly_the_vocabulary(spark, sf001):
    vectors = text.title_word_vectors(spark, sf001).collect()
    vocab = {r["word"] for r in text.title_vocabulary(spark, sf001).collect()}
    assert {r["word"] for r in vectors} == vocab and vocab
    for r in vectors:
        assert len(r["vector"]) == 16 and all(math.isfinite(x) for x in r["vector"])


def test_word_vectors_with_empty_vocabulary(spark, sf0001):
    vocab = text.title_vocabulary(spark, sf0001, min_count=10**9)
    assert vocab.count() == 0
    assert text.title_word_vectors(spark, sf0001, min_count=10**9).count() == 0


def test_synonyms_agree_with_mllib(spark, sf001):
    tokens = text_ops.title_tokens(spark.read.parquet(f"{sf001}/product_processed.parquet"))
    model = text_ops.fit_word_vectors(tokens, min_count=5, partitions=1)
    vectors = text_ops.word_vectors(model)
    probes = spark.createDataFrame([("chai", 0), ("trawer", 1)], "probe string, probe_no int")
    ours = text.synonyms(vectors, probes, k=5).collect()
    for probe_no, word in ((0, "chai"), (1, "trawer")):
        expected = model.findSynonymsArray(word, 5)
        got = sorted((r for r in ours if r["probe_no"] == probe_no), key=lambda r: r["rank"])
        assert [r["word"] for r in got] == [w for w, _ in expected]
        for r, (_, s) in zip(got, expected):
            assert r["similarity"] == pytest.approx(s, rel=1e-4, abs=1e-4)


def test_synonym_report_shape(spark, sf001):
    row = text.title_synonym_report(spark, sf001).first()
    _, n = duck_rows(sf001, "SELECT count(*) FROM product_processed")
    assert row["count_total"] == n[0][0]
    assert row["size_vocabulary"] == text.title_vocabulary(spark, sf001).count()
    for i, probe in enumerate(row["probe_words"]):
        words = [e["word"] for e in row[f"word_{i}_synonyms"]]
        assert probe not in words and len(words) <= 10


def _onehot_frequencies(data_dir):
    _, rows = duck_rows(data_dir, """SELECT count(*) AS f FROM product_processed GROUP BY category
                                     ORDER BY f DESC, category""")
    f = np.array([r[0] for r in rows], dtype=float)
    return f / f.sum()


def test_pca_variance_matches_eigenvalues(spark, sf001):
    got = [r["explained"] for r in encoding.category_pca_variance(spark, sf001).orderBy(
        "component").collect()]
    p = _onehot_frequencies(sf001)
    cov = np.diag(p) - np.outer(p, p)
    eig = np.sort(np.linalg.eigvalsh(cov))[::-1]
    expected = eig[:15] / eig.sum()
    assert len(got) == 15
    assert np.allclose(got, expected, atol=1e-6)
    assert all(a >= b - 1e-12 for a, b in zip(got, got[1:]))


def test_encoding_report_laws(spark, sf001):
    row = encoding.category_encoding_report(spark, sf001).first()
    p = _onehot_frequencies(sf001)
    assert np.allclose(row["meanVector_categoryOneHot"], p, atol=1e-9)
    model = encoding.fit_category_encoding(spark, sf001)
    pc = model.stages[-1].pc.toArray()
    assert np.allclose(pc.T @ pc, np.eye(15), atol=1e-6)
    assert np.linalg.norm(row["meanVector_categoryPCA"]) == pytest.approx(
        np.linalg.norm(pc.T @ p), rel=1e-6)


def test_tree_predictions_laws(spark, sf001):
    preds = models.tree_test_predictions(spark, sf001)
    rows = preds.collect()
    _, n = duck_rows(sf001, "SELECT count(*), min(overall), max(overall) FROM ml_features_train")
    lo, hi = n[0][1], n[0][2]
    assert len({r["prediction"] for r in rows}) <= 32
    assert all(lo <= r["prediction"] <= hi for r in rows)
    baseline = models.baseline_mean_rmse(spark, sf001).first()["test_rmse"]
    rmse = models.tree_regression_report(spark, sf001).first()["test_rmse"]
    assert 0 <= rmse < baseline


def test_tree_leaves_predict_training_mean(spark, sf001):
    train = regression.as_vectors(spark.read.parquet(f"{sf001}/ml_features_train.parquet"))
    model = regression.fit_tree(train, depth=3)
    assert model.depth <= 3
    scored = model.transform(train).groupBy("prediction").agg(F.avg("overall").alias("m"))
    for r in scored.collect():
        assert r["prediction"] == pytest.approx(r["m"], abs=1e-9)


def test_tuning_chooses_first_minimum(spark, sf001):
    rows = models.tree_tuning_report(spark, sf001).orderBy("depth").collect()
    assert [r["depth"] for r in rows] == [5, 7, 9, 12]
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["test_rmse"] is not None
    best = min(r["valid_rmse"] for r in rows)
    first_best = next(r for r in rows if r["valid_rmse"] == best)
    assert chosen[0]["depth"] == first_best["depth"]
    assert all(r["test_rmse"] is None for r in rows if not r["chosen"])


def test_split_is_complete_and_repeatable(spark, sf001):
    a = models.keyed_train_valid_split(spark, sf001)
    b = models.keyed_train_valid_split(spark, sf001).repartition(7)
    assert a.count() == b.count() == a.select("row_id").distinct().count()
    assert a.exceptAll(b).count() == 0
    assert regression.choose_depth([(5, 0.5), (7, 0.4), (9, 0.4)]) == 7


def test_feature_importance_is_a_distribution(spark, sf001):
    rows = models.tree_feature_importance(spark, sf001).collect()
    assert [r["pos"] for r in rows] == list(range(10))
    assert all(r["importance"] >= 0 for r in rows)
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sql_index_agrees_with_mllib_indexer(spark, folder):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sql_index = {r["category"]: r["categoryIndex"] for r in
                 encoding.category_index(spark, data_dir).collect()}
    model = encoding.fit_category_encoding(spark, data_dir)
    labels = model.stages[0].labels
    assert {c: float(i) for i, c in enumerate(labels)} == sql_index


def test_split_rows_keyed_and_random(spark, sf001):
    df = spark.read.parquet(f"{sf001}/ml_features_train.parquet")
    fit, valid = regression.split_rows(df, key="row_id")
    keyed = models.keyed_train_valid_split(spark, sf001)
    assert fit.count() == keyed.where("is_fit").count()
    assert fit.count() + valid.count() == df.count()
    assert fit.join(valid, "row_id").count() == 0
    a, b = regression.split_rows(df, seed=7)
    assert a.count() + b.count() == df.count() and a.join(b, "row_id").count() == 0


def test_random_split_tuning_scores_every_depth(spark, sf001):
    train = regression.as_vectors(spark.read.parquet(f"{sf001}/ml_features_train.parquet"))
    scores = regression.search_depth_random_split(train, depths=(2, 4))
    assert [d for d, _ in scores] == [2, 4] and all(math.isfinite(v) and v > 0 for _, v in scores)
    assert regression.choose_depth(scores) in (2, 4)


def test_features_mean_vector_rejects_ragged_vectors(spark):
    from tests.handmade import write_tables
    # Made-up feature rows of two different lengths.
    ragged = """SELECT * FROM VALUES (CAST(1 AS BIGINT), array(1.0D, 2.0D), 3.0D),
                (CAST(2 AS BIGINT), array(1.0D), 4.0D) AS t(row_id, features, overall)"""
    data_dir = write_tables(spark, {"ml_features_train": ragged})
    with pytest.raises(Exception, match="differing lengths"):
        models.features_mean_vector(spark, data_dir).collect()
