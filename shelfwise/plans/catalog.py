"""Catalogue jobs: preview, key lookup, column profile, validation, duplicates
and the keyed merge of catalogue rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import dedup, profile, validation
from shelfwise.session import run_folder
from shelfwise.plans._io import split_by_reason
from shelfwise.sources.sinks import latest_version, numbered_dirs, stored_bytes
from shelfwise.sources.tables import read_table, table_path

#: Catalogue bytes that one bucket of the keyed product table is meant to hold.
BUCKET_BYTES = 256 << 20


def catalog_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` smallest product keys in binary order, with their position."""
    return profile.preview(read_table(spark, data_dir, "product"), "asin", n)


def most_reviewed_key(review: DataFrame) -> DataFrame:
    """One row: the product key with the most review rows (smallest key on ties)."""
    counts = review.groupBy("asin").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("asin").asc()).limit(1).select("asin")


def product_lookup(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every catalogue row of one product key, all columns unchanged.

    Without ``key`` the most reviewed product is looked up; the one-row key
    table is broadcast (bounded: one row) into a semi-join.
    """
    product = read_table(spark, data_dir, "product")
    if key is not None:
        return profile.lookup(product, "asin", key)
    top = most_reviewed_key(read_table(spark, data_dir, "review"))
    return product.join(F.broadcast(top), "asin", "left_semi")


def catalog_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue column: rows, NULLs, empties and distinct values."""
    return profile.null_profile(read_table(spark, data_dir, "product"))


def product_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows with a malformed key or an impossible price, with the
    reason. Both kinds are stored in one pass, passing rows under
    ``quarantined=false`` and failing rows, which are returned, under
    ``quarantined=true``."""
    tagged = validation.tag(read_table(spark, data_dir, "product"), validation.product_rules())
    return split_by_reason(spark, data_dir, "product", tagged).select("asin", "price", "reason")


def duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product keys held by several rows, with the number of distinct rows among them."""
    return dedup.duplicate_keys(read_table(spark, data_dir, "product"), "asin")


def _bucketed_table(spark: SparkSession, folder: str, schema, key: str, buckets: int) -> str:
    """Register the bucketed Parquet files at ``folder`` as a session table and
    return its name, so Spark reads them with their bucketing by ``key``."""
    name = _table_name(folder)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
              f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS "
              f"LOCATION '{folder}'")
    return name


def _stored_buckets(spark: SparkSession, folder: str) -> int:
    """The number of buckets the version at ``folder`` was written with, which
    its files carry in the description of their key column."""
    return spark.read.parquet(folder).schema["asin"].metadata["buckets"]


def merge_products(spark: SparkSession, table_path: str, incoming: DataFrame,
                   buckets: int = 64) -> DataFrame:
    """Upsert ``incoming`` catalogue rows into the keyed table at ``table_path``.

    The table is a series of ``version=N`` folders; a merge writes version N+1
    from version N and the incoming rows, and the newest complete version is
    the table. Rows are picked deterministically, so merging the same rows
    again yields the same table.

    Every version is written bucketed by ``asin``, so the next merge joins the
    stored table with the incoming keys without shuffling the stored side: only
    the incoming rows move. A version has ``buckets`` buckets, or as many as the
    one before if that had more; each version keeps its own number, so the
    table can grow from merge to merge.
    """
    cols = incoming.columns
    latest = latest_version(spark, table_path)
    current = None
    if latest is not None and spark.read.schema(incoming.schema).parquet(latest).inputFiles():
        stored = _stored_buckets(spark, latest)
        current = spark.table(_bucketed_table(spark, latest, incoming.schema, "asin", stored))
        current = current.select(*cols)
        buckets = max(buckets, stored)
    merged = dedup.upsert(current, incoming, "asin").withMetadata("asin", {"buckets": buckets})
    taken = numbered_dirs(spark, table_path, "version")
    target = f"{table_path.rstrip('/')}/version={(taken[-1][0] + 1) if taken else 1}"
    (merged.repartition(buckets, "asin").write.bucketBy(buckets, "asin").sortBy("asin")
     .format("parquet").option("path", target).mode("errorifexists")
     .saveAsTable(_table_name(target)))
    return spark.read.schema(incoming.schema).parquet(target)


def _table_name(folder: str) -> str:
    return "shelfwise_" + hashlib.sha1(folder.encode("utf-8")).hexdigest()[:16]


def catalog_dedup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the catalogue into its keyed product table (one row per key). The
    table gets more buckets as the catalogue grows."""
    folder = f"{run_folder(spark, 'merge', data_dir)}/product_table"
    size = stored_bytes(spark, table_path(data_dir, "product"))
    return merge_products(spark, folder, read_table(spark, data_dir, "product"),
                          buckets=max(64, size // BUCKET_BYTES))


# ---- SQL (DuckDB) stating the same results, used by the tests ----

CATALOG_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY asin) AS INTEGER) AS pos, asin
FROM product ORDER BY asin LIMIT 5
"""

PRODUCT_LOOKUP_SQL = """
SELECT * FROM product WHERE asin = (
  SELECT asin FROM review GROUP BY asin ORDER BY count(*) DESC, asin LIMIT 1)
"""

_PROFILE_PARTS = [
    ("asin", "asin = ''", True), ("title", "title = ''", True),
    ("price", "false", True), ("imUrl", "imUrl = ''", True), ("brand", "brand = ''", True),
    ("categories", "len(categories) = 0", False),
    ("salesRank", "cardinality(salesRank) = 0", False),
    ("related", "cardinality(related) = 0", False),
    ("description", "description = ''", True),
]

CATALOG_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {empty}) AS n_empty, "
    + (f"count(DISTINCT {c})" if distinct else "CAST(NULL AS BIGINT)")
    + " AS n_distinct FROM product"
    for c, empty, distinct in _PROFILE_PARTS)

PRODUCT_VALIDATION_SQL = """
SELECT asin, price, reason FROM (
  SELECT asin, price,
    CASE WHEN asin IS NULL OR NOT regexp_full_match(asin, '[0-9A-Z]{10}') THEN 'bad_key'
         WHEN price IS NOT NULL AND (price < 0 OR isnan(price) OR isinf(price)) THEN 'bad_price'
    END AS reason
  FROM product) t
WHERE reason IS NOT NULL
"""

DUPLICATE_PRODUCTS_SQL = """
SELECT asin, count(*) AS n_rows,
  count(DISTINCT row(title, price, imUrl, brand, categories, salesRank, related, description))
    AS n_distinct
FROM product GROUP BY asin HAVING count(*) >= 2
"""
