"""Review jobs: distributions, per-product and per-reviewer summaries, top
lists, helpfulness, orphans, duplicates, validation, partitioned storage and
approximate counts.

Every per-product statistic is computed by a grouped aggregate over the
reviews before any join, so a product with a large share of all reviews is
reduced on each partition first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions.dates import utc_date
from shelfwise.functions.nested import first_nested
from shelfwise.functions.text import word_count
from shelfwise.operators import dedup, profile, ratings, reviews, sketches, validation
from shelfwise.plans._io import split_by_reason
from shelfwise.session import checkpointed, run_folder
from shelfwise.sources.sinks import committed_versions, write_version
from shelfwise.sources.tables import read_table

VALID_RATINGS = (1.0, 2.0, 3.0, 4.0, 5.0)

#: Price bands as (label, lower bound inclusive, upper bound exclusive).
PRICE_BANDS = [("0-10", 0, 10), ("10-25", 10, 25), ("25-50", 25, 50),
               ("50-100", 50, 100), ("100+", 100, None)]


def _product(spark, data_dir):
    return read_table(spark, data_dir, "product")


def _review(spark, data_dir):
    return read_table(spark, data_dir, "review")


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per rating value (NULL is a value), share of all, and validity."""
    dist = profile.value_distribution(_review(spark, data_dir), "overall")
    o = F.col("overall")
    return dist.select("overall", "n_reviews", "share",
                       F.when(o.isNull(), F.lit(None).cast("boolean")).otherwise(
                           o.isin(*[F.lit(v) for v in VALID_RATINGS])).alias("valid"))


def review_length_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid rating: reviews, mean and longest length in words, empty texts."""
    rows = _review(spark, data_dir).where(F.col("overall").between(1.0, 5.0)).select(
        "overall", "reviewText", word_count("reviewText").cast("long").alias("w"))
    return rows.groupBy("overall").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("w").alias("mean_words"),
        F.max("w").alias("max_words"),
        F.count_if(F.col("reviewText").isNull() | (F.col("reviewText") == "")).alias("n_empty"),
    )


def brand_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: distinct products, reviews, rated reviews and mean rating."""
    members = _product(spark, data_dir).where(F.col("brand").isNotNull()).select("brand", "asin")
    return ratings.grouped_rating_summary(members, _review(spark, data_dir), "brand")


def category_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first category (NULL is one group): products, reviews, mean rating."""
    members = _product(spark, data_dir).select(
        first_nested("categories").alias("category"), "asin")
    return ratings.grouped_rating_summary(members, _review(spark, data_dir), "category")


def _band(price: F.Column) -> F.Column:
    expr = F.when(price.isNull(), F.lit("unpriced")).when((price < 0) | F.isnan(price), F.lit("invalid"))
    for label, lo, hi in PRICE_BANDS:
        cond = price >= lo if hi is None else (price >= lo) & (price < hi)
        expr = expr.when(cond, F.lit(label))
    return expr


def price_band_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per price band of the reviewed product row: matches, rated, mean rating.
    Negative and NaN prices make a band of their own, 'invalid'.

    Each review matches every catalogue row of its product; the reviews are
    first reduced to one row per product, so the join is one-to-few.
    """
    bands = _product(spark, data_dir).select("asin", _band(F.col("price")).alias("band"))
    stats = ratings.review_stats(_review(spark, data_dir))
    return bands.join(stats, "asin", "inner").groupBy("band").agg(
        F.sum("n_reviews").cast("long").alias("n_reviews"),
        F.sum("n_rated").cast("long").alias("n_rated"),
        F.try_divide(F.sum("rating_sum"), F.sum("n_rated")).alias("mean_rating"),
    )


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC calendar month: reviews, rated reviews, mean rating, share of fives."""
    rows = _review(spark, data_dir).select(
        F.trunc(utc_date("unixReviewTime"), "month").alias("month"), "overall")
    n_rated = F.count("overall")
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        n_rated.alias("n_rated"),
        F.avg("overall").alias("mean_rating"),
        F.when(n_rated > 0, F.count_if(F.col("overall") == 5.0) / n_rated).alias("share_5"),
    )


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: reviews, distinct products, mean rating, first and last day."""
    rows = _review(spark, data_dir).select(
        "reviewerID", "asin", "overall", utc_date("unixReviewTime").alias("d"))
    return rows.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("asin").alias("n_products"),
        F.avg("overall").alias("mean_rating"),
        F.min("d").alias("first_day"),
        F.max("d").alias("last_day"),
    )


def top_reviewed_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the most reviews, with mean rating and a title."""
    stats = _review(spark, data_dir).groupBy("asin").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("overall").alias("mean_rating"))
    order = [F.col("n_reviews").desc(), F.col("asin").asc()]
    # Both the title lookup and the result need these k rows; saved, they are counted once.
    top = checkpointed(stats.orderBy(*order).limit(k))
    # At most k keys: the title lookup is a semi-join against a k-row broadcast.
    titles = _product(spark, data_dir).join(
        F.broadcast(top.select("asin")), "asin", "left_semi").groupBy("asin").agg(
        F.min("title").alias("title"))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.join(F.broadcast(titles), "asin", "left").select(
        "rank", "asin", "n_reviews", "mean_rating", "title")


def top_rated_products(spark: SparkSession, data_dir: str, min_ratings: int = 20,
                       k: int = 10) -> DataFrame:
    """The ``k`` catalogued products with the best mean rating among those with
    at least ``min_ratings`` ratings."""
    stats = _review(spark, data_dir).groupBy("asin").agg(
        F.avg("overall").alias("meanRating"), F.count("overall").alias("countRating"))
    stats = stats.where(F.col("countRating") >= min_ratings).join(
        _product(spark, data_dir).select("asin").distinct(), "asin", "left_semi")
    order = [F.col("meanRating").desc(), F.col("countRating").desc(), F.col("asin").asc()]
    top = stats.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "asin", "meanRating", "countRating")


def product_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: reviews, helpful and total votes, and the helpful share."""
    h = F.col("helpful")
    ok = F.size(h) == 2
    rows = _review(spark, data_dir).select(
        "asin", F.when(ok, F.get(h, 0)).alias("h0"), F.when(ok, F.get(h, 1)).alias("h1"))
    agg = rows.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.coalesce(F.sum("h0"), F.lit(0)).cast("long").alias("helpful_votes"),
        F.coalesce(F.sum("h1"), F.lit(0)).cast("long").alias("total_votes"))
    return agg.withColumn("helpful_share", F.when(
        F.col("total_votes") != 0, F.col("helpful_votes") / F.col("total_votes")))


def most_helpful_reviews(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per product, its ``k`` distinct reviews with the most helpful votes."""
    return reviews.top_helpful(_review(spark, data_dir), k)


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews naming no catalogued product, counted per product key."""
    counts = _review(spark, data_dir).groupBy("asin").agg(F.count(F.lit(1)).alias("n_reviews"))
    return counts.join(_product(spark, data_dir).select("asin").distinct(), "asin", "left_anti")


def unreviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued products without any review, with their number of rows."""
    counts = _product(spark, data_dir).groupBy("asin").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(_review(spark, data_dir).select("asin").distinct(), "asin", "left_anti")


def duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct review rows received more than once, with their number of copies."""
    reps = dedup.repeated_rows(_review(spark, data_dir), ["reviewerID", "asin", "unixReviewTime"])
    return reps.select("_row.reviewerID", "_row.asin", "_row.unixReviewTime", "copies")


def review_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with an invalid rating, vote pair or date text, with the reason.
    Both kinds are stored in one pass, passing rows under ``quarantined=false``
    and failing rows, which are returned, under ``quarantined=true``."""
    tagged = validation.tag(_review(spark, data_dir), validation.review_rules())
    return split_by_reason(spark, data_dir, "review", tagged)


def stored_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews as stored under a folder per UTC review year."""
    path = f"{run_folder(spark, 'store', data_dir)}/review_by_year"
    rows = _review(spark, data_dir).withColumn("year", F.year(utc_date("unixReviewTime")))
    stored = write_version(spark, rows, path, partition_by=["year"], keep=1)
    return spark.read.schema(rows.schema).parquet(stored)


def review_partitioned_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every review under a folder per UTC review year and report the
    stored rows per year. A rerun first completes its own copy of the store and
    then removes the one it replaces, so the counts (one row per year) are taken
    at once."""
    return checkpointed(stored_by_year(spark, data_dir).groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows")))


def saved_version_retention(spark: SparkSession, data_dir: str, keep: int = 2) -> DataFrame:
    """Save the reviews of each year as the next version of one table that keeps
    its ``keep`` newest versions, and list those still stored with their rows.

    The reviews are stored by year first, so that saving a year reads only that
    year. Every run fills a new table.
    """
    reviews_by_year = stored_by_year(spark, data_dir)
    years = [r["year"] for r in reviews_by_year.select("year").distinct().orderBy("year").collect()]
    path = f"{run_folder(spark, 'store', data_dir)}/yearly_versions/{uuid.uuid4().hex}"
    for year in years:
        write_version(spark, reviews_by_year.where(F.col("year") == year), path, keep=keep)
    if not years:
        return spark.createDataFrame([], "version int, year int, n_rows bigint, is_current boolean")
    newest = committed_versions(spark, path)[-1]
    return checkpointed(spark.read.parquet(path).groupBy("version", "year").agg(
        F.count(F.lit(1)).alias("n_rows")).withColumn("is_current", F.col("version") == newest))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: exact review rows and an estimate of distinct reviewers."""
    return sketches.approx_distinct_per_key(_review(spark, data_dir), "asin", "reviewerID")


def approx_top_products(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Products holding at least ``support`` of all reviews, with review counts."""
    return sketches.heavy_hitters(_review(spark, data_dir), "asin", support)


def reviewer_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer with at least one rating: how far their ratings sit from the
    mean rating of the products they rated (a reviewer bias feature).

    Product means are aggregated first (one row per product), then joined to
    the rated reviews and averaged per reviewer.
    """
    rated = _review(spark, data_dir).where(F.col("overall").isNotNull()).select(
        "reviewerID", "asin", "overall")
    means = rated.groupBy("asin").agg(F.avg("overall").alias("_pm"))
    joined = rated.join(means, "asin", "inner")
    return joined.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("n_rated"),
        F.avg("overall").alias("mean_rating"),
        F.avg("_pm").alias("mean_product_rating"),
        F.avg(F.col("overall") - F.col("_pm")).alias("bias"),
    )


def late_review_detection(spark: SparkSession, data_dir: str, threshold_days: int = 30) -> DataFrame:
    """Reviews received at least ``threshold_days`` after a later-dated review."""
    return reviews.late_reviews(_review(spark, data_dir), threshold_days)


def review_receipt_delays(spark: SparkSession, data_dir: str, late_days: int = 30) -> DataFrame:
    """Per day of receipt: reviews received, their mean and greatest age in days, and
    how many were at least ``late_days`` old. It shows how long results by review
    day stay open, and when a feed delivers a backlog."""
    received = utc_date("unixReceivedTime")
    age = F.date_diff(received, utc_date("unixReviewTime"))
    return read_table(spark, data_dir, "review_arrivals").groupBy(received.alias("received_day")).agg(
        F.count(F.lit(1)).alias("n_received"), F.avg(age).alias("mean_age"),
        F.max(age).alias("max_age"), F.count_if(age >= late_days).alias("n_late"))


# ---- SQL (DuckDB) stating the same results, used by the tests ----

_DAY = "(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER))"

_REVIEW_STATS_SQL = """
SELECT asin, count(*) AS n, count(overall) AS rated, sum(overall) AS s FROM review GROUP BY asin
"""

RATING_DISTRIBUTION_SQL = """
SELECT overall, count(*) AS n_reviews, count(*) / (SELECT count(*) FROM review) AS share,
  CASE WHEN overall IS NULL THEN NULL ELSE overall IN (1.0, 2.0, 3.0, 4.0, 5.0) END AS valid
FROM review GROUP BY overall
"""

REVIEW_LENGTH_BY_RATING_SQL = """
SELECT overall, count(*) AS n_reviews, avg(w) AS mean_words, max(w) AS max_words,
  count(*) FILTER (WHERE reviewText IS NULL OR reviewText = '') AS n_empty
FROM (SELECT overall, reviewText,
        coalesce(len(regexp_extract_all(reviewText, '[^ \\t\\r\\n]+')), 0) AS w
      FROM review WHERE overall BETWEEN 1.0 AND 5.0) t
GROUP BY overall
"""

BRAND_RATING_SUMMARY_SQL = f"""
WITH b AS (SELECT DISTINCT brand, asin FROM product WHERE brand IS NOT NULL),
r AS ({_REVIEW_STATS_SQL})
SELECT brand, count(*) AS n_products, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_reviews,
  CAST(coalesce(sum(rated), 0) AS BIGINT) AS n_rated,
  CASE WHEN sum(rated) > 0 THEN sum(s) / sum(rated) END AS mean_rating
FROM b LEFT JOIN r USING (asin) GROUP BY brand
"""

CATEGORY_RATING_SUMMARY_SQL = f"""
WITH c AS (SELECT DISTINCT nullif(categories[1][1], '') AS category, asin FROM product),
r AS ({_REVIEW_STATS_SQL})
SELECT category, count(*) AS n_products, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_reviews,
  CAST(coalesce(sum(rated), 0) AS BIGINT) AS n_rated,
  CASE WHEN sum(rated) > 0 THEN sum(s) / sum(rated) END AS mean_rating
FROM c LEFT JOIN r USING (asin) GROUP BY category
"""

PRICE_BAND_RATINGS_SQL = f"""
WITH p AS (SELECT asin, CASE WHEN price IS NULL THEN 'unpriced' WHEN price < 0 OR isnan(price) THEN 'invalid'
                             WHEN price < 10 THEN '0-10' WHEN price < 25 THEN '10-25'
                             WHEN price < 50 THEN '25-50' WHEN price < 100 THEN '50-100'
                             ELSE '100+' END AS band FROM product),
r AS ({_REVIEW_STATS_SQL})
SELECT band, CAST(sum(n) AS BIGINT) AS n_reviews, CAST(sum(rated) AS BIGINT) AS n_rated,
  CASE WHEN sum(rated) > 0 THEN sum(s) / sum(rated) END AS mean_rating
FROM p JOIN r USING (asin) GROUP BY band
"""

MONTHLY_RATING_TREND_SQL = f"""
SELECT CAST(date_trunc('month', {_DAY}) AS DATE) AS month, count(*) AS n_reviews,
  count(overall) AS n_rated, avg(overall) AS mean_rating,
  CASE WHEN count(overall) > 0
       THEN (count(*) FILTER (WHERE overall = 5.0)) / count(overall) END AS share_5
FROM review GROUP BY 1
"""

REVIEWER_ACTIVITY_SQL = f"""
SELECT reviewerID, count(*) AS n_reviews, count(DISTINCT asin) AS n_products,
  avg(overall) AS mean_rating, min({_DAY}) AS first_day, max({_DAY}) AS last_day
FROM review GROUP BY reviewerID
"""

TOP_REVIEWED_PRODUCTS_SQL = """
WITH r AS (SELECT asin, count(*) AS n_reviews, avg(overall) AS mean_rating
           FROM review GROUP BY asin ORDER BY n_reviews DESC, asin LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, asin) AS INTEGER) AS rank,
  asin, n_reviews, mean_rating,
  (SELECT min(title) FROM product p WHERE p.asin = r.asin) AS title
FROM r
"""

TOP_RATED_PRODUCTS_SQL = """
WITH r AS (SELECT asin, avg(overall) AS meanRating, count(overall) AS countRating
           FROM review WHERE asin IN (SELECT asin FROM product)
           GROUP BY asin HAVING count(overall) >= 20)
SELECT CAST(row_number() OVER (ORDER BY meanRating DESC, countRating DESC, asin) AS INTEGER)
         AS rank, asin, meanRating, countRating
FROM r ORDER BY rank LIMIT 10
"""

PRODUCT_HELPFULNESS_SQL = """
SELECT asin, count(*) AS n_reviews, CAST(coalesce(sum(h0), 0) AS BIGINT) AS helpful_votes,
  CAST(coalesce(sum(h1), 0) AS BIGINT) AS total_votes,
  CASE WHEN coalesce(sum(h1), 0) <> 0 THEN sum(h0) / sum(h1) END AS helpful_share
FROM (SELECT asin, CASE WHEN len(helpful) = 2 THEN helpful[1] END AS h0,
             CASE WHEN len(helpful) = 2 THEN helpful[2] END AS h1 FROM review) t
GROUP BY asin
"""

MOST_HELPFUL_REVIEWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM review WHERE len(helpful) = 2),
r AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY helpful[1] DESC, helpful[2] ASC,
                                   unixReviewTime ASC, reviewerID ASC) AS rn FROM d)
SELECT asin, CAST(rn AS INTEGER) AS rank, reviewerID, helpful[1] AS helpful_votes,
  helpful[2] AS total_votes, overall, unixReviewTime
FROM r WHERE rn <= 3
"""

ORPHAN_REVIEWS_SQL = """
SELECT asin, count(*) AS n_reviews FROM review
WHERE asin NOT IN (SELECT asin FROM product) GROUP BY asin
"""

UNREVIEWED_PRODUCTS_SQL = """
SELECT asin, count(*) AS n_rows FROM product
WHERE asin NOT IN (SELECT asin FROM review) GROUP BY asin
"""

DUPLICATE_REVIEWS_SQL = """
SELECT reviewerID, asin, unixReviewTime, count(*) AS copies FROM review
GROUP BY reviewerID, asin, reviewerName, helpful, reviewText, overall, summary,
         unixReviewTime, reviewTime
HAVING count(*) >= 2
"""

REVIEW_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN overall IS NOT NULL AND overall NOT IN (1.0, 2.0, 3.0, 4.0, 5.0) THEN 'bad_rating'
    WHEN helpful IS NULL OR len(helpful) <> 2 OR helpful[1] IS NULL OR helpful[2] IS NULL
         OR helpful[1] < 0 OR helpful[1] > helpful[2] THEN 'bad_helpful'
    WHEN reviewTime IS NULL OR unixReviewTime IS NULL
         OR reviewTime <> strftime({_DAY}, '%m %-d, %Y') THEN 'bad_time'
  END AS reason FROM review) t
WHERE reason IS NOT NULL
"""

REVIEW_PARTITIONED_STORE_SQL = f"""
SELECT CAST(year({_DAY}) AS INTEGER) AS year, count(*) AS n_rows FROM review GROUP BY 1
"""

SAVED_VERSION_RETENTION_SQL = f"""
SELECT *, version = max(version) OVER () AS is_current FROM (
  SELECT CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS version, year, n_rows
  FROM ({REVIEW_PARTITIONED_STORE_SQL}) y) v
ORDER BY version DESC LIMIT 2
"""

REVIEW_RECEIPT_DELAYS_SQL = """
SELECT DATE '1970-01-01' + CAST(received AS INTEGER) AS received_day, count(*) AS n_received,
  avg(received - day) AS mean_age, CAST(max(received - day) AS INTEGER) AS max_age,
  count(*) FILTER (WHERE received - day >= 30) AS n_late
FROM (SELECT floor(unixReceivedTime / 86400) AS received, floor(unixReviewTime / 86400) AS day
      FROM review_arrivals) t
GROUP BY received
"""

REVIEWER_RATING_BIAS_SQL = """
WITH rated AS (SELECT reviewerID, asin, overall FROM review WHERE overall IS NOT NULL),
m AS (SELECT asin, avg(overall) AS pm FROM rated GROUP BY asin)
SELECT reviewerID, count(*) AS n_rated, avg(overall) AS mean_rating,
  avg(pm) AS mean_product_rating, avg(overall - pm) AS bias
FROM rated JOIN m USING (asin) GROUP BY reviewerID
"""
