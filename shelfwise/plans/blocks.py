"""Single building blocks run over the real tables.

Each job applies one operator of the library (a read, a projection, a filter,
a cast, a join, an aggregate, an explode, a vector mean) to the catalogue,
review or feature tables and returns what it produces. They document and test
the blocks the larger jobs are made of.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import stats
from shelfwise.functions.nested import list_size_or_null, map_list
from shelfwise.plans import reports
from shelfwise.session import run_folder
from shelfwise.sources.caching import cache_group as cache_tables
from shelfwise.sources.sinks import read_report, save_report
from shelfwise.sources.tables import read_table


def _product(spark, data_dir):
    return read_table(spark, data_dir, "product")


def _review(spark, data_dir):
    return read_table(spark, data_dir, "review")


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue read with its declared schema."""
    return _product(spark, data_dir)


def cache_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache the catalogue phase (product, review) and release the model phase
    (the two feature tables); one row per table with its rows and cache state."""
    tables = {name: read_table(spark, data_dir, name) for name in
              ("product", "review", "ml_features_train", "ml_features_test")}
    for name in ("ml_features_train", "ml_features_test"):
        tables[name].persist()
    cache_tables(tables, {"product", "review"})
    rows = [(name, df.count(), df.is_cached) for name, df in tables.items()]
    for df in tables.values():
        if df.is_cached:
            df.unpersist()
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, cached boolean")


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the rating report as one JSON record and return it as read back."""
    report = reports.rating_report_of(_product(spark, data_dir), _review(spark, data_dir))
    path = f"{run_folder(spark, 'json_reports', data_dir)}/task_1"
    save_report(spark, report, path, fmt="json")
    return read_report(spark, path, fmt="json", schema=report.schema)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and price of every catalogue row."""
    return _product(spark, data_dir).select("asin", "price")


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed columns per catalogue row: title length, number of category
    paths, number of sales-rank entries and also-viewed list length."""
    return _product(spark, data_dir).withColumns({
        "title_length": F.length("title"),
        "n_paths": F.when(F.col("categories").isNotNull(), F.size("categories")),
        "n_rank_entries": F.when(F.col("salesRank").isNotNull(), F.size("salesRank")),
        "countAlsoViewed": list_size_or_null(map_list("related", "also_viewed")).cast("int"),
    }).select("asin", "title_length", "n_paths", "n_rank_entries", "countAlsoViewed")


def filter_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows without a price."""
    return _product(spark, data_dir).where(F.col("price").isNull()).select("asin", "title")


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price as a 32-bit float and title as text, with casts that give NULL
    instead of failing."""
    p = _product(spark, data_dir)
    return p.select("asin", F.col("price").try_cast(T.FloatType()).alias("price"),
                    F.col("title").try_cast(T.StringType()).alias("title"))


def unmatched_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of catalogue rows whose product has no review (an anti-join)."""
    reviewed = _review(spark, data_dir).select("asin").distinct()
    return _product(spark, data_dir).join(reviewed, "asin", "left_anti").agg(
        stats.row_count().alias("n_unmatched"))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of review rows, repeats counted."""
    return _review(spark, data_dir).agg(stats.row_count().alias("n_rows"))


def column_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the non-NULL listed prices."""
    return _product(spark, data_dir).agg(stats.column_mean("price").alias("mean_price"))


def column_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance of the non-NULL listed prices."""
    return _product(spark, data_dir).agg(stats.column_variance("price").alias("variance_price"))


def null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of catalogue rows without a price."""
    return _product(spark, data_dir).agg(stats.null_count("price").alias("numNulls_price"))


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct non-NULL titles."""
    return _product(spark, data_dir).agg(stats.distinct_count("title").alias("countDistinct_title"))


def match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of catalogue rows whose title reads 'unknown'."""
    return _product(spark, data_dir).agg(
        stats.match_count("title", "unknown").alias("numUnknown_title"))


def group_mean_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewed product: mean and non-NULL count of its ratings."""
    return _review(spark, data_dir).groupBy("asin").agg(
        F.avg("overall").alias("meanRating"), F.count("overall").alias("countRating"))


def also_viewed_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue row: the also-viewed list (NULL when missing or empty) and
    its length (NULL, never 0)."""
    rows = _product(spark, data_dir).select("asin", map_list("related", "also_viewed").alias("L"))
    return rows.select("asin", F.col("L").alias("also_viewed"),
                       list_size_or_null("L").cast("int").alias("countAlsoViewed"))


def explode_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per also-viewed element; one NULL row for a missing or empty list."""
    return _product(spark, data_dir).select(
        "asin", F.explode_outer(map_list("related", "also_viewed")).alias("target"))


def vector_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise mean of the training feature vectors (MLlib Summarizer)."""
    train = read_table(spark, data_dir, "ml_features_train")
    mean = train.select(array_to_vector("features").alias("v")).agg(
        Summarizer.mean(F.col("v")).alias("m"))
    return mean.select(F.posexplode(vector_to_array("m")).alias("pos", "mean")).select(
        F.col("pos").cast("int").alias("pos"), "mean")


# ---- SQL (DuckDB) stating the same results, used by the tests ----

LOAD_TABLE_SQL = "SELECT * FROM product"

SELECT_COLUMNS_SQL = "SELECT asin, price FROM product"

DERIVE_COLUMNS_SQL = """
SELECT asin, CAST(length(title) AS INTEGER) AS title_length,
  CAST(len(categories) AS INTEGER) AS n_paths,
  CAST(cardinality(salesRank) AS INTEGER) AS n_rank_entries,
  CAST(CASE WHEN len(related['also_viewed']) > 0 THEN len(related['also_viewed']) END AS INTEGER)
    AS countAlsoViewed
FROM product
"""

FILTER_NULLS_SQL = "SELECT asin, title FROM product WHERE price IS NULL"

CAST_COLUMNS_SQL = "SELECT asin, CAST(price AS FLOAT) AS price, title FROM product"

UNMATCHED_COUNT_SQL = """
SELECT count(*) AS n_unmatched FROM product WHERE asin NOT IN (SELECT asin FROM review)
"""

ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM review"

COLUMN_MEAN_SQL = "SELECT avg(price) AS mean_price FROM product"

COLUMN_VARIANCE_SQL = "SELECT var_samp(price) AS variance_price FROM product"

NULL_COUNT_SQL = "SELECT count(*) FILTER (WHERE price IS NULL) AS numNulls_price FROM product"

DISTINCT_COUNT_SQL = "SELECT count(DISTINCT title) AS countDistinct_title FROM product"

MATCH_COUNT_SQL = """
SELECT count(*) FILTER (WHERE title = 'unknown') AS numUnknown_title FROM product
"""

GROUP_MEAN_COUNT_SQL = """
SELECT asin, avg(overall) AS meanRating, count(overall) AS countRating FROM review GROUP BY asin
"""

ALSO_VIEWED_LISTS_SQL = """
SELECT asin, CASE WHEN len(related['also_viewed']) > 0 THEN related['also_viewed'] END AS also_viewed,
  CAST(CASE WHEN len(related['also_viewed']) > 0 THEN len(related['also_viewed']) END AS INTEGER)
    AS countAlsoViewed
FROM product
"""

EXPLODE_LIST_SQL = """
SELECT asin, unnest(CASE WHEN len(related['also_viewed']) > 0 THEN related['also_viewed']
                         ELSE [NULL] END) AS target
FROM product
"""

VECTOR_MEAN_SQL = """
SELECT CAST(pos - 1 AS INTEGER) AS pos, avg(v) AS mean
FROM (SELECT unnest(features) AS v, generate_subscripts(features, 1) AS pos
      FROM ml_features_train) t
GROUP BY pos
"""

WRITE_REPORT_SQL = reports.RATING_REPORT_SQL

