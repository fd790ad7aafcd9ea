"""Skewed inputs built by the test: one product holds a third of all reviews,
one review is copied hundreds of times, one product key fills many catalogue
rows and one key is listed by most products. Results must equal the SQL
statements of the same jobs."""

from __future__ import annotations

import random

import pytest

from shelfwise.plans import catalog, categories, related, reports, reviews
from tests.handmade import write_tables
from tests.oracle import assert_matches


def _products(n=300):
    rows = []
    for i in range(n):
        asin = "HOT0000000" if i % 3 == 0 else f"B{i:09d}"
        listed = ", ".join(["'POP0000000'"] + [f"'B{(i * 7 + j) % n:09d}'" for j in range(3)])
        price = "CAST(NULL AS DOUBLE)" if i % 5 == 0 else f"CAST({i % 40} AS DOUBLE)"
        rank = f"map('Toys', {i % 17})" if i % 4 else "map('Home', 3)"
        rows.append(f"('{asin}', 't{i % 9}', {price}, NULL, 'b{i % 4}', array(array('Toys')), "
                    f"{rank}, map('also_viewed', array({listed})), NULL)")
    rows.append("('POP0000000', 'popular', CAST(12 AS DOUBLE), NULL, 'b0', array(array('Toys')), "
                "map('Toys', 1), map('also_viewed', array('B000000001')), NULL)")
    return ("SELECT * FROM VALUES " + ",\n".join(rows) +
            " AS t(asin, title, price, imUrl, brand, categories, salesRank, related, description)")


def _reviews(n=3000):
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            # Made-up review copied many times.
            rows.append("('RCOPY', 'HOT0000000', 'x', array(CAST(9 AS BIGINT), CAST(9 AS BIGINT)), "
                        "'same text', CAST(5 AS DOUBLE), 's', CAST(1057276800 AS BIGINT), '07 4, 2003')")
            continue
        asin = "HOT0000000" if i % 3 == 1 and i % 2 == 0 else f"B{rnd.randrange(320):09d}"
        votes = rnd.randrange(5)
        rating = "CAST(NULL AS DOUBLE)" if i % 11 == 0 else f"CAST({1 + i % 5} AS DOUBLE)"
        rows.append(f"('R{i % 97}', '{asin}', 'n', array(CAST({votes} AS BIGINT), CAST({votes + i % 3} AS BIGINT)), "
                    f"'text {i % 13}', {rating}, 's', CAST({1057276800 + 86400 * (i % 50)} AS BIGINT), 'x')")
    return ("SELECT * FROM VALUES " + ",\n".join(rows) +
            " AS t(reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, "
            "unixReviewTime, reviewTime)")


@pytest.fixture(scope="module")
def skew_dir(spark):
    return write_tables(spark, {"product": _products(), "review": _reviews()})


JOBS = [
    (reports, "rating_features"), (reports, "rating_report"),
    (reports, "related_price_features"), (reports, "related_price_report"),
    (reviews, "most_helpful_reviews"), (reviews, "duplicate_reviews"),
    (reviews, "brand_rating_summary"), (reviews, "price_band_ratings"),
    (reviews, "top_reviewed_products"), (reviews, "reviewer_activity"),
    (catalog, "duplicate_products"), (categories, "sales_rank_percentile"),
    (related, "also_viewed_in_degree"), (related, "also_viewed_edges"),
    (related, "mutual_also_viewed_pairs"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[j[1] for j in JOBS])
def test_skewed_inputs_match_sql(spark, skew_dir, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    assert_matches(getattr(module, name)(spark, skew_dir), skew_dir, sql)
