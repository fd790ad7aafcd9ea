"""Category paths, sales ranks and price statistics per best-sales category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.nested import first_map_entry
from shelfwise.operators import nested, ordering, sketches
from shelfwise.sources.tables import read_table


def _product(spark, data_dir):
    return read_table(spark, data_dir, "product")


def sales_rank_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales-rank entry of every catalogue row, in stored order."""
    return nested.sales_rank_entries(_product(spark, data_dir))


def category_path_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name of every category path, with path number and level."""
    return nested.category_path_names(_product(spark, data_dir))


def category_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products per full category path (names joined by ' > ')."""
    paths = nested.category_paths(_product(spark, data_dir))
    counts = paths.groupBy("path").agg(F.count_distinct("asin").alias("n_products"))
    return counts.select(
        F.array_join("path", " > ").alias("path"),
        F.size("path").cast("int").alias("depth"),
        "n_products")


def _best_sales(product: DataFrame) -> DataFrame:
    """Catalogue rows with their price and first sales-rank entry."""
    entry = first_map_entry("salesRank")
    return product.select("asin", "price", entry["key"].alias("bestSalesCategory"),
                          entry["value"].alias("bestSalesRank"))


def sales_category_rank_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per best-sales category (NULL is one group): rows, rank spread, priced rows
    and mean price."""
    rows = _best_sales(_product(spark, data_dir))
    return rows.groupBy("bestSalesCategory").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("bestSalesRank").alias("min_rank"),
        F.max("bestSalesRank").alias("max_rank"),
        F.avg("bestSalesRank").alias("mean_rank"),
        F.count("price").alias("n_priced"),
        F.avg("price").alias("mean_price"),
    )


def sales_rank_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue row with a best-sales category and rank: its position among
    the rows of that category (smaller rank is better) and the percentile."""
    rows = _best_sales(_product(spark, data_dir)).where(
        F.col("bestSalesCategory").isNotNull() & F.col("bestSalesRank").isNotNull()
    ).select("asin", "bestSalesCategory", "bestSalesRank")
    ranked = ordering.rank_within_group(rows, "bestSalesCategory", "bestSalesRank")
    return ranked.select(
        "asin", "bestSalesCategory", "bestSalesRank",
        F.col("n_in_group").cast("long").alias("n_in_category"),
        F.col("rank_pos").cast("long").alias("rank_pos"),
        F.when(F.col("n_in_group") == 1, F.lit(0.0)).otherwise(
            (F.col("rank_pos") - 1) / (F.col("n_in_group") - 1)).alias("percentile"),
    )


def price_quartiles_by_sales_category(spark: SparkSession, data_dir: str,
                                      relative_error: float = 0.01) -> DataFrame:
    """Approximate price quartiles per best-sales category (NULL is one group)."""
    rows = _best_sales(_product(spark, data_dir))
    return sketches.grouped_quartiles(rows, "bestSalesCategory", "price", relative_error)


def price_median_approx(spark: SparkSession, data_dir: str,
                        relative_error: float = 0.01) -> DataFrame:
    """Approximate median of the listed prices and the exact number of prices."""
    return sketches.approx_median(_product(spark, data_dir), "price", relative_error)


# ---- SQL (DuckDB) stating the same results, used by the tests ----

SALES_RANK_ENTRIES_SQL = """
SELECT asin, CAST(i AS INTEGER) AS pos, map_keys(salesRank)[i] AS category,
       map_values(salesRank)[i] AS salesRank
FROM (SELECT asin, salesRank, generate_subscripts(map_keys(salesRank), 1) AS i
      FROM product WHERE cardinality(salesRank) > 0) t
"""

CATEGORY_PATH_NAMES_SQL = """
WITH p AS (
  SELECT asin, categories[i] AS path, i AS path_no
  FROM (SELECT asin, categories, generate_subscripts(categories, 1) AS i FROM product) t)
SELECT asin, CAST(path_no AS INTEGER) AS path_no, CAST(lvl AS INTEGER) AS level, path[lvl] AS name
FROM (SELECT asin, path_no, path, generate_subscripts(path, 1) AS lvl FROM p) u
"""

CATEGORY_PATH_COUNTS_SQL = """
WITH p AS (SELECT asin, unnest(categories) AS path FROM product),
g AS (SELECT path AS p, count(DISTINCT asin) AS n_products FROM p
      WHERE nullif(path[1], '') IS NOT NULL GROUP BY path)
SELECT array_to_string(p, ' > ') AS path, CAST(len(p) AS INTEGER) AS depth, n_products FROM g
"""

_BEST_SALES_SQL = """
SELECT asin, price, map_keys(salesRank)[1] AS bestSalesCategory,
       map_values(salesRank)[1] AS bestSalesRank FROM product
"""

SALES_CATEGORY_RANK_STATS_SQL = f"""
WITH f AS ({_BEST_SALES_SQL})
SELECT bestSalesCategory, count(*) AS n_rows, min(bestSalesRank) AS min_rank,
  max(bestSalesRank) AS max_rank, avg(bestSalesRank) AS mean_rank,
  count(price) AS n_priced, avg(price) AS mean_price
FROM f GROUP BY bestSalesCategory
"""

SALES_RANK_PERCENTILE_SQL = f"""
WITH f AS ({_BEST_SALES_SQL}),
r AS (SELECT asin, bestSalesCategory, bestSalesRank,
        count(*) OVER (PARTITION BY bestSalesCategory) AS n_in_category,
        rank() OVER (PARTITION BY bestSalesCategory ORDER BY bestSalesRank) AS rank_pos
      FROM f WHERE bestSalesCategory IS NOT NULL AND bestSalesRank IS NOT NULL)
SELECT asin, bestSalesCategory, bestSalesRank, n_in_category, CAST(rank_pos AS BIGINT) AS rank_pos,
  CASE WHEN n_in_category = 1 THEN 0.0
       ELSE (rank_pos - 1) / (n_in_category - 1) END AS percentile
FROM r
"""
