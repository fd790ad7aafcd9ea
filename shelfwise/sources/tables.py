"""Declared schemas of the catalogue, review and model tables, and their reader.

Tables are read with these schemas rather than inferred ones, so that a file
with a drifting type fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRODUCT = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("imUrl", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("categories", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("salesRank", T.MapType(T.StringType(), T.IntegerType())),
    T.StructField("related", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    T.StructField("description", T.StringType()),
])

REVIEW = T.StructType([
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("helpful", T.ArrayType(T.LongType())),
    T.StructField("reviewText", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("reviewTime", T.StringType()),
])

REVIEW_ARRIVALS = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("unixReceivedTime", T.LongType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
])

PRODUCT_PROCESSED = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
])

ML_FEATURES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("overall", T.DoubleType()),
])

PRODUCT_RECRAWL = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("brand", T.StringType()),
    T.StructField("categories", T.ArrayType(T.ArrayType(T.StringType()))),
])

LISTINGS = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("shop", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("pack_size", T.LongType()),
    T.StructField("price", T.DoubleType()),
])

SEARCHES = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("words", T.StringType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "product": PRODUCT,
    "review": REVIEW,
    "review_arrivals": REVIEW_ARRIVALS,
    "product_processed": PRODUCT_PROCESSED,
    "ml_features_train": ML_FEATURES,
    "ml_features_test": ML_FEATURES,
    "product_recrawl": PRODUCT_RECRAWL,
    "listings": LISTINGS,
    "searches": SEARCHES,
    "embeddings": EMBEDDINGS,
}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` (one file or folder, ``<name>.<fmt>``) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.format(fmt).schema(SCHEMAS[name]).load(table_path(data_dir, name, fmt))
