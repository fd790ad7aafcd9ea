"""Rating histories, dense core, taste factors and link scores against brute force."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest

from shelfwise.operators import recommend, relations
from shelfwise.plans import recommend as jobs
from shelfwise.session import session_settings


def _core(pairs: set, k: int) -> set:
    while True:
        by = [pd.Series([p[i] for p in pairs], dtype=object).value_counts() for i in (0, 1)]
        kept = {p for p in pairs if by[0][p[0]] >= k and by[1][p[1]] >= k}
        if kept == pairs:
            return kept
        pairs = kept


@pytest.mark.parametrize("k", [2, 3, 50])
def test_dense_core_matches_brute_force(spark, k):
    rng = np.random.default_rng(3)
    rows = [(f"r{a}", f"p{b}", float(c)) for a, b, c in
            zip(rng.zipf(1.5, 400) % 60, rng.integers(0, 40, 400), rng.integers(1, 6, 400))]
    review = spark.createDataFrame(rows + [("r1", "p1", None)], "reviewerID string, asin string, overall double")
    got = recommend.dense_core(review, k).collect()
    assert {(r["reviewerID"], r["asin"]) for r in got} == _core({r[:2] for r in rows} | {("r1", "p1")}, k)
    for r in got:
        mine = [x[2] for x in rows if x[:2] == (r["reviewerID"], r["asin"])]
        assert r["n_reviews"] == len(mine) + ((r["reviewerID"], r["asin"]) == ("r1", "p1"))
        assert r["mean_rating"] == (pytest.approx(np.mean(mine)) if mine else None)


@pytest.mark.parametrize("hot", [3, 15, 10_000])
def test_similar_products_match_brute_force(spark, monkeypatch, hot):
    """Several blocks, and products that count as hot in some, all or none of them."""
    monkeypatch.setattr(recommend, "HOT_REVIEWERS", hot)
    monkeypatch.setattr(recommend, "BLOCK_ROWS", 60)
    monkeypatch.setattr(recommend, "COUPLES", 100)
    rng = np.random.default_rng(5)
    rows = [(f"r{a}", f"p{b}") for a, b in zip(rng.zipf(1.4, 900) % 70, rng.zipf(1.3, 900) % 50)] + [("alone", "once")]
    by = {}
    for reviewer, product in rows:
        by.setdefault(product, set()).add(reviewer)
    want = set()
    for a in by:
        near = sorted((-len(by[a] & by[b]) / len(by[a] | by[b]), -len(by[a] & by[b]), b) for b in by if b != a and by[a] & by[b])
        want |= {(a, rank, b, -n, -s) for rank, (s, n, b) in enumerate(near[:10], 1)}
    review = spark.createDataFrame(rows, "reviewerID string, asin string")
    assert {tuple(r) for r in recommend.co_reviewed(review).collect()} == want


def test_couples_of_products_are_not_shuffled(spark):
    """A reviewer of 3000 products has 4.5 million couples; only the best of each product leave the tasks."""
    review = spark.range(3000).selectExpr("'all' AS reviewerID", "CAST(id AS STRING) AS asin")
    similar = recommend.co_reviewed(review)
    assert similar.count() == 30000
    assert "Join [reviewerID" not in similar._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("part", [50, 150_000])
def test_recommendations_match_brute_force(spark, monkeypatch, part):
    """Repeated reviews, a product that no other one shares a reviewer with, and reviews without a reviewer."""
    monkeypatch.setattr(recommend, "PART_REVIEWS", part)
    rng = np.random.default_rng(8)
    rows = [(f"r{a}", f"p{b}") for a, b in zip(rng.zipf(1.4, 600) % 50, rng.zipf(1.3, 600) % 60)] + [("alone", "once"), (None, "p1"), (None, "p2")]
    review = spark.createDataFrame(rows, "reviewerID string, asin string")
    similar = recommend.co_reviewed(review)
    scores = {}
    lists = [(r["asin"], r["similar_asin"], r["similarity"]) for r in similar.collect()]
    for reviewer, product in set(rows):
        for asin, other, similarity in lists:
            if asin == product and (reviewer is None or (reviewer, other) not in rows):
                mine = scores.setdefault(reviewer, {})
                mine[other] = mine.get(other, 0) + similarity
    want = {(reviewer, rank, asin, -score) for reviewer, mine in scores.items()
            for rank, (score, asin) in enumerate(sorted((-round(s, 9), a) for a, s in mine.items())[:10], 1)}
    assert {tuple(r) for r in recommend.recommended(review, similar).collect()} == want


def test_reviewed_products_are_shuffled_once_for_both_uses(spark, sf0001):
    """Similar products are found from them, and then brought to the reviewers through them."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        found = jobs.reviewer_recommendations(spark, sf0001)
        assert found.collect()
    assert "ReusedExchange [reviewerID" in found._jdf.queryExecution().executedPlan().toString()


def test_similar_products_need_no_shuffle_to_drop_repeated_reviews(spark):
    review = spark.createDataFrame([("a", "x"), ("a", "y"), ("a", "y"), ("b", "y")], "reviewerID string, asin string")
    similar = recommend.co_reviewed(review)
    assert not re.search(r"hashpartitioning\(reviewerID#\d+, asin", similar._jdf.queryExecution().executedPlan().toString())
    assert {tuple(r) for r in similar.collect()} == {("x", 1, "y", 1, 0.5), ("y", 1, "x", 1, 0.5)}


def test_missing_reviewers_and_products_make_no_couples(spark):
    """All reviews without a reviewer still count as one reviewer of each of their products."""
    rows = [("a", "x"), ("a", "y"), ("a", "x"), ("a", None), (None, "x"), (None, "x"), (None, "z"), (None, None)]
    review = spark.createDataFrame(rows, "reviewerID string, asin string")
    similar = recommend.co_reviewed(review)
    assert {tuple(r) for r in similar.collect()} == {("x", 1, "y", 1, 0.5), ("y", 1, "x", 1, 0.5)}
    assert {tuple(r) for r in recommend.recommended(review, similar).collect()} == {(None, 1, "y", 0.5)}


def test_candidates_are_added_up_before_any_shuffle_of_them(spark):
    review = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "y")], "reviewerID string, asin string")
    similar = spark.createDataFrame([("x", "y", 0.5), ("y", "x", 0.5)], "asin string, similar_asin string, similarity double")
    found = recommend.recommended(review, similar)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("HashAggregate") < plan.index("Exchange")
    assert [tuple(r) for r in found.collect()] == [("b", 1, "x", 0.5)]


def test_page_rank_matches_the_solved_equation(spark):
    links = {"A": ["B", "C", "C", None, "A"], "B": ["C"], "C": ["A", "X"], "D": ["C"], "E": []}
    product = spark.createDataFrame(
        [(a, {"also_viewed": t}) for a, t in links.items()] + [("A", {"also_viewed": links["A"]}), ("F", None)],
        "asin string, related map<string, array<string>>")
    nodes = [*"ABCDEFX"]
    n = len(nodes)
    moves = np.full((n, n), 1 / n)
    for a, targets in links.items():
        to = {t for t in targets if t and t != a}
        if to:
            moves[nodes.index(a)] = [0.85 * (t in to) / len(to) + 0.15 / n for t in nodes]
    exact = np.linalg.matrix_power(moves, 200)[0]
    got = {r["asin"]: r for r in relations.page_rank(product).collect()}
    assert sorted(got) == nodes
    assert [got[a]["score"] for a in nodes] == pytest.approx(list(exact), rel=0.01)
    assert [a for a in nodes if not got[a]["in_catalog"]] == ["X"]


def test_page_rank_of_rings_and_hubs(spark):
    """A ring, a hub that all point to, and a pair that most visits swing between."""
    swing = {"a": ["b"], "b": ["a"]} | {f"to{i}": ["a"] for i in range(50)}
    links = swing | {f"n{i}": [f"n{(i + 1) % 30}", "hub"] for i in range(30)} | {"hub": ["n0"], "n3": ["n4"]} | {f"leaf{i}": ["hub"] for i in range(300)}
    product = spark.createDataFrame([(a, {"also_viewed": t}) for a, t in links.items()], "asin string, related map<string, array<string>>")
    nodes = list(links)
    moves = np.zeros((len(nodes), len(nodes)))
    for a, to in links.items():
        for t in to:
            moves[nodes.index(a), nodes.index(t)] = 1 / len(to)
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * moves.T, np.full(len(nodes), 0.15 / len(nodes)))
    got = {r["asin"]: r["score"] for r in relations.page_rank(product).collect()}
    assert [got[a] for a in nodes] == pytest.approx(list(exact), rel=0.01)


def test_numbers_have_no_gaps(spark):
    values = spark.range(1000).selectExpr("CAST(id % 300 AS STRING) AS key").repartition(7)
    found = recommend.numbered(values, "key", "no").collect()
    assert sorted(r["no"] for r in found) == list(range(300))


def test_latest_ratings_are_held_out(spark, sf0001):
    t = pd.read_parquet(f"{sf0001}/review.parquet").dropna(subset=["overall"])
    pairs = t.groupby(["reviewerID", "asin"]).agg(
        overall=("overall", "mean"), time=("unixReviewTime", "max")).reset_index()
    pairs = pairs.sort_values(["reviewerID", "time", "asin"])
    several = pairs[pairs.groupby("reviewerID")["asin"].transform("size") >= 2]
    held = several.groupby("reviewerID").tail(1)
    known = set(pairs.drop(held.index)["asin"])
    got = jobs.latest_rating_prediction(spark, sf0001).collect()
    assert {(r["reviewerID"], r["asin"], round(r["overall"], 6)) for r in got} == {
        (a, b, round(c, 6)) for a, b, c in zip(held["reviewerID"], held["asin"], held["overall"])}
    assert len(got) == len(held) > 0
    for r in got:
        assert (r["prediction"] is None) == (r["asin"] not in known)
        assert r["prediction"] is None or np.isfinite(r["prediction"])


def test_rating_model_is_scored_on_later_reviews(spark, sf001):
    t = pd.read_parquet(f"{sf001}/review.parquet").dropna(subset=["overall"]).sort_values("unixReviewTime")
    cut = t["unixReviewTime"].iloc[-(-3 * len(t) // 4) - 1]
    fit, test = t[t["unixReviewTime"] <= cut], t[t["unixReviewTime"] > cut]
    got = jobs.rating_model_run(spark, sf001).first()
    assert (got["cut_time"], got["n_fit"], got["n_test"]) == (cut, len(fit), len(test))
    assert got["baseline_rmse"] == pytest.approx(np.sqrt(((test["overall"] - fit["overall"].mean()) ** 2).mean()))
    assert 0 < got["test_rmse"] < 1.5 * got["baseline_rmse"]
