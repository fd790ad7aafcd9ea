"""Empty, one-row and all-NULL inputs, and the numeric edge cases of the
imputation and synonym operators. All rows are made up for the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import impute, sketches, text as text_ops
from shelfwise.plans import reports, reviews
from tests.handmade import write_tables

EMPTY_PRODUCT = """SELECT * FROM VALUES ('X', 't', CAST(1 AS DOUBLE), NULL, NULL,
  CAST(NULL AS ARRAY<ARRAY<STRING>>), CAST(NULL AS MAP<STRING, INT>),
  CAST(NULL AS MAP<STRING, ARRAY<STRING>>), NULL)
  AS t(asin, title, price, imUrl, brand, categories, salesRank, related, description) WHERE false"""

EMPTY_REVIEW = """SELECT * FROM VALUES ('R', 'X', NULL, array(CAST(0 AS BIGINT), CAST(0 AS BIGINT)),
  '', CAST(NULL AS DOUBLE), '', CAST(0 AS BIGINT), '')
  AS t(reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime,
       reviewTime) WHERE false"""

NULL_PRICES = """SELECT * FROM VALUES
  ('A', NULL, CAST(NULL AS DOUBLE), NULL, NULL, CAST(NULL AS ARRAY<ARRAY<STRING>>),
   CAST(NULL AS MAP<STRING, INT>), CAST(NULL AS MAP<STRING, ARRAY<STRING>>), NULL),
  ('B', '', CAST(NULL AS DOUBLE), NULL, NULL, CAST(NULL AS ARRAY<ARRAY<STRING>>),
   CAST(NULL AS MAP<STRING, INT>), CAST(NULL AS MAP<STRING, ARRAY<STRING>>), NULL)
  AS t(asin, title, price, imUrl, brand, categories, salesRank, related, description)"""

ONE_REVIEW = """SELECT * FROM VALUES ('R', 'A', NULL, array(CAST(1 AS BIGINT), CAST(1 AS BIGINT)),
  'ok', CAST(4 AS DOUBLE), '', CAST(86400 AS BIGINT), '01 2, 1970')
  AS t(reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime,
       reviewTime)"""


@pytest.fixture(scope="module")
def empty_dir(spark):
    return write_tables(spark, {"product": EMPTY_PRODUCT, "review": EMPTY_REVIEW})


@pytest.fixture(scope="module")
def null_dir(spark):
    return write_tables(spark, {"product": NULL_PRICES, "review": ONE_REVIEW})


def test_reports_on_empty_tables(spark, empty_dir):
    r0 = reports.catalog_overview(spark, empty_dir).first()
    assert r0["count_total"] == 0 and r0["mean_price"] is None
    r1 = reports.rating_report(spark, empty_dir).first()
    assert r1["count_total"] == 0 and r1["mean_meanRating"] is None
    assert reports.related_price_features(spark, empty_dir).count() == 0
    assert reviews.rating_distribution(spark, empty_dir).count() == 0


def test_all_null_prices_stay_null(spark, null_dir):
    rows = reports.imputed_product_features(spark, null_dir).collect()
    assert all(r["meanImputedPrice"] is None and r["medianImputedPrice"] is None for r in rows)
    assert [r["unknownImputedTitle"] for r in sorted(rows, key=lambda r: r["asin"])] == [
        "unknown", "unknown"]
    r4 = reports.imputation_report(spark, null_dir).first()
    assert r4["numNulls_meanImputedPrice"] == 2 and r4["variance_meanImputedPrice"] is None


def test_one_row_statistics(spark, null_dir):
    r1 = reports.rating_report(spark, null_dir).first()
    assert r1["count_total"] == 2
    assert r1["mean_meanRating"] == 4.0 and r1["variance_meanRating"] is None
    assert r1["numNulls_countRating"] == 1


def test_median_is_an_element_not_an_average(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "price double")
    row = sketches.approx_median(df, "price", relative_error=0.0001).first()
    assert row["median_price"] == 2.0 and row["n_prices"] == 4


def test_nan_passes_through_the_mean_fill(spark):
    df = spark.createDataFrame([("a", float("nan"), "t"), ("b", None, None), ("c", 2.0, "x")],
                               "asin string, price double, title string")
    rows = {r["asin"]: r for r in impute.imputed_product_features(df).collect()}
    assert math.isnan(rows["a"]["meanImputedPrice"])
    assert math.isnan(rows["b"]["meanImputedPrice"])
    assert rows["c"]["meanImputedPrice"] == 2.0


def test_unknown_probe_gives_no_rows(spark):
    vectors = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [0.9, 0.1]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]),
         (6, [1.0, None]), (7, [1.0, 0.0, 0.0])], "vec_id bigint, embedding array<double>")
    probes = spark.createDataFrame([(1, [1.0, 0.0]), (99, None), (5, [0.0, 0.0])],
                                   "probe_id bigint, probe_vec array<double>")
    rows = text_ops.cosine_top_k(vectors, probes, "vec_id", "embedding", k=10).orderBy("rank").collect()
    assert [r["probe_id"] for r in rows] == [1, 1]
    assert [r["vec_id"] for r in rows] == [2, 3]
    assert rows[0]["similarity"] == pytest.approx(0.9 / math.sqrt(0.82))
    assert rows[1]["similarity"] == pytest.approx(0.0)
    assert vectors.where(F.col("vec_id") == 1).count() == 1


def test_price_bands_account_for_every_match(spark):
    prices = [("A", -1.0), ("B", float("nan")), ("C", None), ("D", 0.0), ("E", 100.0), ("F", float("inf")), ("A", 12.0)]
    rows = " UNION ALL ".join(
        f"""SELECT '{asin}' AS asin, '' AS title, CAST({'NULL' if price is None else repr(str(price))} AS DOUBLE) AS price,
        '' AS imUrl, '' AS brand, CAST(NULL AS ARRAY<ARRAY<STRING>>) AS categories, CAST(NULL AS MAP<STRING, INT>) AS salesRank,
        CAST(NULL AS MAP<STRING, ARRAY<STRING>>) AS related, '' AS description""" for asin, price in prices)
    reviews_of = " UNION ALL ".join(ONE_REVIEW.replace("'A'", f"'{asin}'") for asin in "ABCDEFZ")
    got = {r.band: r.n_reviews for r in reviews.price_band_ratings(spark, write_tables(spark, {"product": rows, "review": reviews_of})).collect()}
    assert got == {"invalid": 2, "unpriced": 1, "0-10": 1, "100+": 2, "10-25": 1}
