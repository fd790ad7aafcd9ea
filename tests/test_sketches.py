"""Approximate answers checked against their stated error bounds, using exact
counts computed by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from shelfwise.plans import categories, reviews
from tests.oracle import duck_rows


def _rank_ok(value, values, p, slack):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - p * n) <= slack for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_median_bound(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    row = categories.price_median_approx(spark, data_dir).first()
    _, prices = duck_rows(data_dir, "SELECT price FROM product WHERE price IS NOT NULL")
    prices = [p[0] for p in prices]
    assert row["n_prices"] == len(prices)
    assert _rank_ok(row["median_price"], prices, 0.5, 0.01 * len(prices))


def test_price_quartiles_bound(spark, sf001):
    got = categories.price_quartiles_by_sales_category(spark, sf001).collect()
    _, rows = duck_rows(sf001, """SELECT map_keys(salesRank)[1] AS c, price FROM product
                                  WHERE price IS NOT NULL""")
    groups = {}
    for c, p in rows:
        groups.setdefault(c, []).append(p)
    assert len(got) == len(groups)
    for r in got:
        values = groups[r["bestSalesCategory"]]
        n = len(values)
        assert r["n_priced"] == n
        assert r["q25"] <= r["q50"] <= r["q75"]
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert _rank_ok(q, values, p, 0.01 * n + 1)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_distinct_reviewers_bound(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r["asin"]: r for r in reviews.approx_distinct_reviewers(spark, data_dir).collect()}
    _, exact = duck_rows(data_dir, """SELECT asin, count(*), count(DISTINCT reviewerID)
                                      FROM review GROUP BY asin""")
    assert len(got) == len(exact)
    within5 = 0
    for asin, n, d in exact:
        r = got[asin]
        assert r["n_reviews"] == n
        err = abs(r["est_reviewers"] - d) / d
        assert err <= 0.15
        within5 += err <= 0.05
    assert within5 >= 0.99 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_bound(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r["asin"]: r["est_reviews"] for r in reviews.approx_top_products(spark, data_dir).collect()}
    _, counts = duck_rows(data_dir, "SELECT asin, count(*) FROM review GROUP BY asin")
    total = sum(c for _, c in counts)
    freq = dict(counts)
    for asin, f in freq.items():
        if f >= 0.01 * total:
            assert asin in got
    for asin, est in got.items():
        assert freq[asin] >= (0.01 - 0.001) * total
        assert freq[asin] - 0.001 * total <= est <= freq[asin]
