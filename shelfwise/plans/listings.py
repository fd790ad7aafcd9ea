"""Jobs over the listings of many shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import estimates, linkage
from shelfwise.sources.tables import read_table


def catalog_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing, the group of listings that offer the same product under titles that
    differ by typing mistakes, case or spacing only."""
    return linkage.link_records(read_table(spark, data_dir, "listings"), "listing_id", "title")


def price_from_other_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing with a price estimated from its shop, title, brand, category and pack
    size, and its own price filled with that where it has none."""
    return estimates.estimated_prices(read_table(spark, data_dir, "listings"))
