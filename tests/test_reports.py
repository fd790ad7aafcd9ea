"""Catalogue feature tables and reports against DuckDB, plus the median bound."""

from __future__ import annotations

import pytest

from shelfwise.plans import reports
from tests.oracle import assert_matches, duck_rows

CASES = [
    ("catalog_overview", reports.CATALOG_OVERVIEW_SQL),
    ("rating_features", reports.RATING_FEATURES_SQL),
    ("rating_report", reports.RATING_REPORT_SQL),
    ("category_rank_features", reports.CATEGORY_RANK_FEATURES_SQL),
    ("category_rank_report", reports.CATEGORY_RANK_REPORT_SQL),
    ("related_price_features", reports.RELATED_PRICE_FEATURES_SQL),
    ("related_price_report", reports.RELATED_PRICE_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, folder):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(getattr(reports, name)(spark, data_dir), data_dir, sql)


def _median_ok(m, prices, e=0.01):
    prices = sorted(prices)
    n = len(prices)
    ranks = [i + 1 for i, p in enumerate(prices) if p == m]
    return any(abs(r - 0.5 * n) <= e * n for r in ranks)


def test_imputation_median_bound(spark, sf001):
    feats = reports.imputed_product_features(spark, sf001)
    _, prices = duck_rows(sf001, "SELECT price FROM product WHERE price IS NOT NULL")
    prices = [p[0] for p in prices]
    _, nulls = duck_rows(sf001, "SELECT count(*) FROM product WHERE price IS NULL")
    product = spark.read.parquet(f"{sf001}/product.parquet")
    medians = {r[0] for r in feats.join(
        product.where("price IS NULL").select("asin").distinct(), "asin").select(
        "medianImputedPrice").collect()}
    assert nulls[0][0] > 0 and len(medians) == 1
    assert _median_ok(medians.pop(), prices)


def test_imputation_report_consistent(spark, sf001):
    report = reports.imputation_report(spark, sf001).first()
    _, exact = duck_rows(sf001, """
        SELECT count(*), avg(coalesce(price, (SELECT avg(price) FROM product))),
               count(*) FILTER (WHERE title IS NULL OR title = '' OR title = 'unknown')
        FROM product""")
    count_total, mean_mean, unknowns = exact[0]
    assert report["count_total"] == count_total
    assert abs(report["mean_meanImputedPrice"] - mean_mean) < 1e-9
    assert report["numUnknowns_unknownImputedTitle"] == unknowns
    assert report["numNulls_medianImputedPrice"] == 0


def test_product_feature_table_projects_to_sources(spark, sf001):
    table = reports.product_feature_table(spark, sf001)
    assert table.count() == reports.rating_features(spark, sf001).count()
    cols = ["asin", "countAlsoViewed", "meanPriceAlsoViewed"]
    assert_matches(table.select(*cols), sf001, reports.RELATED_PRICE_FEATURES_SQL)
    assert_matches(table.select("asin", "meanRating", "countRating"), sf001,
                   reports.RATING_FEATURES_SQL)


def test_product_feature_table_other_columns(spark, sf001):
    table = reports.product_feature_table(spark, sf001)
    assert_matches(table.select("asin", "category", "bestSalesCategory", "bestSalesRank"),
                   sf001, reports.CATEGORY_RANK_FEATURES_SQL)
    imputed = reports.imputed_product_features(spark, sf001)
    cols = ["asin", "meanImputedPrice", "medianImputedPrice", "unknownImputedTitle"]
    a = sorted(tuple(r) for r in table.select(*cols).collect())
    b = sorted(tuple(r) for r in imputed.select(*cols).collect())
    assert a == b
