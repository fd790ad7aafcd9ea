"""The catalogue feature tables and their summary reports.

Each report is one ``agg`` over its feature table, so it costs one Spark job
(the reviews' aggregate, the join and all statistics are planned together).
Reports are saved as one record under their report names ``task_0`` to
``task_4``; feature tables are written as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.nested import first_map_entry, first_nested, list_size_or_null, map_list
from shelfwise.functions.stats import summary_aggs
from shelfwise.operators import impute, nested, ratings, relations
from shelfwise.plans._io import saved_report, saved_table
from shelfwise.sources.tables import read_table

REPORT_NAMES = {
    "catalog_overview": "task_0",
    "rating_report": "task_1",
    "category_rank_report": "task_2",
    "related_price_report": "task_3",
    "imputation_report": "task_4",
}


# ---------------------------------------------------------------- builders

def catalog_overview_of(product: DataFrame) -> DataFrame:
    """Row count and mean non-NULL price."""
    return product.agg(F.count(F.lit(1)).alias("count_total"), F.avg("price").alias("mean_price"))


def rating_report_of(product: DataFrame, review: DataFrame) -> DataFrame:
    feats = ratings.rating_features(product, review)
    return feats.agg(F.count(F.lit(1)).alias("count_total"),
                     *summary_aggs("meanRating"), *summary_aggs("countRating"))


def category_rank_report_of(product: DataFrame) -> DataFrame:
    feats = nested.category_rank_features(product)
    return feats.agg(
        F.count(F.lit(1)).alias("count_total"),
        F.avg("bestSalesRank").alias("mean_bestSalesRank"),
        F.var_samp("bestSalesRank").alias("variance_bestSalesRank"),
        F.count_if(F.col("category").isNull()).alias("numNulls_category"),
        F.count_distinct("category").alias("countDistinct_category"),
        F.count_if(F.col("bestSalesCategory").isNull()).alias("numNulls_bestSalesCategory"),
        F.count_distinct("bestSalesCategory").alias("countDistinct_bestSalesCategory"),
    )


def related_price_report_of(product: DataFrame) -> DataFrame:
    feats = relations.related_price_features(product)
    return feats.agg(F.count(F.lit(1)).alias("count_total"),
                     *summary_aggs("meanPriceAlsoViewed"), *summary_aggs("countAlsoViewed"))


def imputation_report_of(product: DataFrame, relative_error: float = 0.01) -> DataFrame:
    feats = impute.imputed_product_features(product, relative_error)
    return feats.agg(
        F.count(F.lit(1)).alias("count_total"),
        *summary_aggs("meanImputedPrice"), *summary_aggs("medianImputedPrice"),
        F.count_if(F.col("unknownImputedTitle") == F.lit("unknown")).alias(
            "numUnknowns_unknownImputedTitle"),
    )


def catalogue_features_of(product: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """All features that the catalogue alone gives, one row per catalogue row.

    Row-local features (category, sales rank, imputed title) are projections;
    the fill statistics are one broadcast row; also-viewed prices join on the
    key and list identity.
    """
    entry = first_map_entry("salesRank")
    rows = product.select(
        "asin", "title", F.col("price").cast("double").alias("price"),
        first_nested("categories").alias("category"),
        entry["key"].alias("bestSalesCategory"), entry["value"].alias("bestSalesRank"),
        map_list("related", "also_viewed").alias("L"),
    ).withColumn("lid", relations.list_id("asin", "L"))
    means = relations.neighbour_mean_price(
        rows.select("asin", "lid", "L"), relations.price_stats(product), ["asin", "lid"])
    fill = impute.fill_statistics(rows, "price", relative_error)
    joined = rows.join(means, ["asin", "lid"], "left")
    return joined.crossJoin(F.broadcast(fill)).select(
        "asin", "category", "bestSalesCategory", "bestSalesRank",
        list_size_or_null("L").cast("int").alias("countAlsoViewed"),
        F.col("mean_price").alias("meanPriceAlsoViewed"),
        F.coalesce("price", "fill_mean").alias("meanImputedPrice"),
        F.coalesce("price", "fill_median").alias("medianImputedPrice"),
        impute.impute_text("title").alias("unknownImputedTitle"),
    )


def product_feature_table_of(product: DataFrame, review: DataFrame,
                             relative_error: float = 0.01) -> DataFrame:
    """Catalogue features and ratings side by side, one row per catalogue row.
    Ratings join on the product key, one row per key after aggregation."""
    features = catalogue_features_of(product, relative_error)
    rating = review.groupBy("asin").agg(F.avg("overall").alias("meanRating"),
                                        F.count("overall").alias("countRating"))
    key, *others = features.columns
    return features.join(rating, "asin", "left").select(key, "meanRating", "countRating", *others)


# ---------------------------------------------------------------- jobs

def _product(spark, data_dir):
    return read_table(spark, data_dir, "product")


def _review(spark, data_dir):
    return read_table(spark, data_dir, "review")


def catalog_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of catalogue rows and their mean price; saved as ``task_0``."""
    return saved_report(spark, data_dir, "task_0", catalog_overview_of(_product(spark, data_dir)))


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue row, mean and count of its product's ratings; written as a table."""
    feats = ratings.rating_features(_product(spark, data_dir), _review(spark, data_dir))
    return saved_table(spark, data_dir, "rating_features", feats)


def rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the per-row rating features; saved as ``task_1``."""
    report = rating_report_of(_product(spark, data_dir), _review(spark, data_dir))
    return saved_report(spark, data_dir, "task_1", report)


def category_rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """First category, best-sales category and rank per catalogue row; written as a table."""
    feats = nested.category_rank_features(_product(spark, data_dir))
    return saved_table(spark, data_dir, "category_rank_features", feats)


def category_rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the flattened category features; saved as ``task_2``."""
    return saved_report(spark, data_dir, "task_2", category_rank_report_of(_product(spark, data_dir)))


def related_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also-viewed count and mean listed price per catalogue row; written as a table."""
    feats = relations.related_price_features(_product(spark, data_dir))
    return saved_table(spark, data_dir, "related_price_features", feats)


def related_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the also-viewed features; saved as ``task_3``."""
    return saved_report(spark, data_dir, "task_3", related_price_report_of(_product(spark, data_dir)))


def imputed_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean- and median-filled prices and 'unknown'-filled titles; written as a table."""
    feats = impute.imputed_product_features(_product(spark, data_dir))
    return saved_table(spark, data_dir, "imputed_product_features", feats)


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the imputed columns; saved as ``task_4``."""
    return saved_report(spark, data_dir, "task_4", imputation_report_of(_product(spark, data_dir)))


def product_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide feature row per catalogue row; written as a table."""
    table = product_feature_table_of(_product(spark, data_dir), _review(spark, data_dir))
    return saved_table(spark, data_dir, "product_feature_table", table)


# ---- SQL (DuckDB) stating the same results, used by the tests ----

CATALOG_OVERVIEW_SQL = """
SELECT count(*) AS count_total, avg(price) AS mean_price FROM product
"""

RATING_FEATURES_SQL = """
SELECT p.asin, r.meanRating, r.countRating
FROM product p LEFT JOIN (
  SELECT asin, avg(overall) AS meanRating, count(overall) AS countRating
  FROM review GROUP BY asin) r ON p.asin = r.asin
"""

RATING_REPORT_SQL = f"""
WITH f AS ({RATING_FEATURES_SQL})
SELECT count(*) AS count_total,
  avg(meanRating) AS mean_meanRating, var_samp(meanRating) AS variance_meanRating,
  count(*) FILTER (WHERE meanRating IS NULL) AS numNulls_meanRating,
  avg(countRating) AS mean_countRating, var_samp(countRating) AS variance_countRating,
  count(*) FILTER (WHERE countRating IS NULL) AS numNulls_countRating
FROM f
"""

CATEGORY_RANK_FEATURES_SQL = """
SELECT asin,
  nullif(categories[1][1], '') AS category,
  map_keys(salesRank)[1] AS bestSalesCategory,
  map_values(salesRank)[1] AS bestSalesRank
FROM product
"""

CATEGORY_RANK_REPORT_SQL = f"""
WITH f AS ({CATEGORY_RANK_FEATURES_SQL})
SELECT count(*) AS count_total,
  avg(bestSalesRank) AS mean_bestSalesRank, var_samp(bestSalesRank) AS variance_bestSalesRank,
  count(*) FILTER (WHERE category IS NULL) AS numNulls_category,
  count(DISTINCT category) AS countDistinct_category,
  count(*) FILTER (WHERE bestSalesCategory IS NULL) AS numNulls_bestSalesCategory,
  count(DISTINCT bestSalesCategory) AS countDistinct_bestSalesCategory
FROM f
"""

RELATED_PRICE_FEATURES_SQL = """
WITH base AS (
  SELECT row_number() OVER () AS rid, asin,
    CASE WHEN len(related['also_viewed']) > 0 THEN related['also_viewed'] END AS l
  FROM product),
priced AS (
  SELECT asin AS target, sum(price) AS s, count(price) AS c
  FROM product WHERE price IS NOT NULL GROUP BY asin),
e AS (SELECT rid, unnest(l) AS target FROM base),
m AS (SELECT rid, sum(s) / sum(c) AS mp FROM e JOIN priced USING (target) GROUP BY rid)
SELECT base.asin, CAST(len(base.l) AS INTEGER) AS countAlsoViewed, m.mp AS meanPriceAlsoViewed
FROM base LEFT JOIN m USING (rid)
"""

RELATED_PRICE_REPORT_SQL = f"""
WITH f AS ({RELATED_PRICE_FEATURES_SQL})
SELECT count(*) AS count_total,
  avg(meanPriceAlsoViewed) AS mean_meanPriceAlsoViewed,
  var_samp(meanPriceAlsoViewed) AS variance_meanPriceAlsoViewed,
  count(*) FILTER (WHERE meanPriceAlsoViewed IS NULL) AS numNulls_meanPriceAlsoViewed,
  avg(countAlsoViewed) AS mean_countAlsoViewed,
  var_samp(countAlsoViewed) AS variance_countAlsoViewed,
  count(*) FILTER (WHERE countAlsoViewed IS NULL) AS numNulls_countAlsoViewed
FROM f
"""
