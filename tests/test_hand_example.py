"""The hand-worked catalogue example: every NULL, empty and zero case of the
feature tables, checked value by value."""

from __future__ import annotations

import pytest

from shelfwise.plans import reports
from tests.handmade import PRODUCT_SQL, REVIEW_SQL, write_tables


@pytest.fixture(scope="module")
def hand_dir(spark):
    return write_tables(spark, {"product": PRODUCT_SQL, "review": REVIEW_SQL})


def _by_asin(df):
    return {r["asin"]: r.asDict() for r in df.collect()}


def test_rating_features(spark, hand_dir):
    rows = _by_asin(reports.rating_features(spark, hand_dir))
    assert rows["A"]["meanRating"] == 4.0 and rows["A"]["countRating"] == 2
    assert rows["B"]["meanRating"] == 2.0 and rows["B"]["countRating"] == 1
    assert rows["C"]["meanRating"] is None and rows["C"]["countRating"] == 0
    assert rows["D"]["meanRating"] is None and rows["D"]["countRating"] is None
    assert rows["E"]["countRating"] is None


def test_category_rank_features(spark, hand_dir):
    rows = _by_asin(reports.category_rank_features(spark, hand_dir))
    assert [rows[k]["category"] for k in "ABCDE"] == ["Music", None, None, "Music", None]
    assert [rows[k]["bestSalesCategory"] for k in "ABCDE"] == ["Music", None, None, "Toys", "Toys"]
    assert [rows[k]["bestSalesRank"] for k in "ABCDE"] == [5, None, None, 9, 1]


def test_related_price_features(spark, hand_dir):
    rows = _by_asin(reports.related_price_features(spark, hand_dir))
    assert [rows[k]["countAlsoViewed"] for k in "ABCDE"] == [5, None, None, 2, 2]
    assert rows["A"]["meanPriceAlsoViewed"] == pytest.approx(40 / 3)
    assert rows["B"]["meanPriceAlsoViewed"] is None
    assert rows["D"]["meanPriceAlsoViewed"] is None
    assert rows["E"]["meanPriceAlsoViewed"] == pytest.approx(30.0)


def test_imputed_product_features(spark, hand_dir):
    rows = _by_asin(reports.imputed_product_features(spark, hand_dir))
    assert [rows[k]["meanImputedPrice"] for k in "ABCDE"] == [10, 20, 20, 0, 50]
    assert [rows[k]["medianImputedPrice"] for k in "ABCDE"] == [10, 20, 10, 0, 50]
    assert [rows[k]["unknownImputedTitle"] for k in "ABCDE"] == [
        "Red  Piano ", "unknown", "unknown", "unknown", " "]


def test_reports_on_hand_example(spark, hand_dir):
    r1 = reports.rating_report(spark, hand_dir).first()
    assert r1["count_total"] == 5 and r1["numNulls_meanRating"] == 3
    assert r1["numNulls_countRating"] == 2
    r3 = reports.related_price_report(spark, hand_dir).first()
    assert r3["numNulls_meanPriceAlsoViewed"] == 3 and r3["numNulls_countAlsoViewed"] == 2
    r4 = reports.imputation_report(spark, hand_dir).first()
    assert r4["numUnknowns_unknownImputedTitle"] == 3
