"""Flattening of nested category paths and ordered sales-rank maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.nested import first_map_entry, first_nested


def category_rank_features(product: DataFrame) -> DataFrame:
    """Per catalogue row: first category, and key and value of the first
    sales-rank entry in stored order (the "best" category and its rank)."""
    entry = first_map_entry("salesRank")
    return product.select(
        "asin",
        first_nested("categories").alias("category"),
        entry["key"].alias("bestSalesCategory"),
        entry["value"].alias("bestSalesRank"),
    )


def sales_rank_entries(product: DataFrame) -> DataFrame:
    """One row per sales-rank entry: 1-based position in stored order, category, rank."""
    return product.select(
        "asin", F.posexplode("salesRank").alias("pos0", "category", "salesRank")
    ).select("asin", (F.col("pos0") + 1).cast("int").alias("pos"), "category", "salesRank")


def category_path_names(product: DataFrame) -> DataFrame:
    """One row per name of each category path: ``path_no`` and ``level`` are 1-based."""
    paths = product.select("asin", F.posexplode("categories").alias("p0", "path"))
    return paths.select(
        "asin", "p0", F.posexplode("path").alias("l0", "name")
    ).select(
        "asin",
        (F.col("p0") + 1).cast("int").alias("path_no"),
        (F.col("l0") + 1).cast("int").alias("level"),
        "name",
    )


def category_paths(product: DataFrame) -> DataFrame:
    """``(asin, path)`` for every non-empty path whose first name is neither
    NULL nor ''."""
    paths = product.select("asin", F.explode("categories").alias("path"))
    return paths.where(F.nullif(F.get("path", 0), F.lit("")).isNotNull())
