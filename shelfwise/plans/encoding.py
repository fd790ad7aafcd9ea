"""Category index, one-hot vectors, PCA projection, explained variance and the
encoding report."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import encode
from shelfwise.plans._io import saved_report
from shelfwise.session import run_folder
from shelfwise.sources.sinks import save_model
from shelfwise.sources.tables import read_table

PCA_K = 15


def _processed(spark, data_dir):
    return read_table(spark, data_dir, "product_processed")


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories numbered by descending frequency (ties in binary order)."""
    return encode.category_index(_processed(spark, data_dir))


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each processed row with its category index and full-width one-hot list."""
    return encode.one_hot(_processed(spark, data_dir))


def fit_category_encoding(spark: SparkSession, data_dir: str, k: int = PCA_K,
                          save: bool = False) -> PipelineModel:
    """Fit index, one-hot and PCA stages; with ``save``, also save the fitted
    pipeline (indexer, encoder and projection) as a new model version."""
    model = encode.fit_encoding(_processed(spark, data_dir), "category", k)
    if save:
        save_model(spark, model, f"{run_folder(spark, 'models', data_dir)}/category_encoding")
    return model


def category_pca_projection(spark: SparkSession, data_dir: str, k: int = PCA_K) -> DataFrame:
    """Each processed row's one-hot vector projected on the top ``k`` components."""
    model = fit_category_encoding(spark, data_dir, k)
    encoded = model.transform(_processed(spark, data_dir))
    return encoded.select("asin", "category", "categoryIndex",
                          vector_to_array("categoryPCA").alias("categoryPCA"))


def category_pca_variance(spark: SparkSession, data_dir: str, k: int = PCA_K) -> DataFrame:
    """Share of the one-hot variance explained by each of the top ``k`` components."""
    model = fit_category_encoding(spark, data_dir, k)
    explained = model.stages[-1].explainedVariance.toArray().tolist()
    return spark.createDataFrame(
        [(i + 1, float(v)) for i, v in enumerate(explained)], "component int, explained double")


def category_encoding_report_of(spark: SparkSession, data_dir: str, k: int = PCA_K) -> DataFrame:
    """One row: row count and mean one-hot and PCA vectors; the fitted pipeline
    is saved."""
    model = fit_category_encoding(spark, data_dir, k, save=True)
    return encode.encoding_means(model.transform(_processed(spark, data_dir)))


def category_encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean one-hot and PCA vectors; saved as ``task_6``."""
    return saved_report(spark, data_dir, "task_6", category_encoding_report_of(spark, data_dir))


# ---- SQL (DuckDB) stating the same results, used by the tests ----

CATEGORY_INDEX_SQL = """
WITH c AS (SELECT category, count(*) AS frequency FROM product_processed
           WHERE category IS NOT NULL GROUP BY category)
SELECT category, frequency,
  CAST(row_number() OVER (ORDER BY frequency DESC, category) - 1 AS DOUBLE) AS categoryIndex
FROM c
"""

CATEGORY_ONE_HOT_SQL = f"""
WITH i AS ({CATEGORY_INDEX_SQL}),
k AS (SELECT count(*) AS k FROM i)
SELECT p.asin, p.category, i.categoryIndex,
  list_transform(range(k.k), lambda x: CASE WHEN x = CAST(i.categoryIndex AS BIGINT)
                                       THEN 1.0 ELSE 0.0 END::DOUBLE) AS categoryOneHot
FROM product_processed p JOIN i ON p.category = i.category CROSS JOIN k
"""
