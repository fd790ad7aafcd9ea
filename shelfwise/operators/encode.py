"""Categorical encoding: frequency index, one-hot vectors and PCA projection.

The index and one-hot encodings are SQL: a grouped count, a rank over the
distinct categories, and a vector built per row. The number of categories K is
the one-hot width, so it is small by nature (a K-wide vector per row); the rank
window therefore works on K rows.

The PCA needs the K x K covariance of the one-hot vectors. MLlib computes its
Gramian with a tree aggregation over the rows and solves the eigenproblem on
the driver, which holds K x K doubles: bounded by the encoding width, not by
the row count.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def category_index(df: DataFrame, col: str = "category") -> DataFrame:
    """Distinct non-NULL categories numbered 0.. by descending frequency, ties by
    category in binary order."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(
        F.count(F.lit(1)).alias("frequency"))
    order = Window.orderBy(F.col("frequency").desc(), F.col(col).asc())
    return counts.select(col, "frequency",
                         (F.row_number().over(order) - 1).cast("double").alias("categoryIndex"))


def one_hot(df: DataFrame, col: str = "category", keep: tuple[str, ...] = ("asin",)) -> DataFrame:
    """Each row with its category index and a K-wide one-hot list (no slot dropped)."""
    index = category_index(df, col)
    width = index.agg(F.count(F.lit(1)).alias("_k"))
    # Every output row holds one value per category, so the index fits wherever a row does.
    rows = df.select(*keep, col).join(F.broadcast(index.select(col, "categoryIndex")), col, "inner")
    rows = rows.crossJoin(F.broadcast(width))
    hot = F.transform(
        F.sequence(F.lit(0), F.col("_k") - 1),
        lambda i: F.when(i == F.col("categoryIndex").cast("int"), F.lit(1.0)).otherwise(F.lit(0.0)))
    return rows.select(*keep, col, "categoryIndex", hot.alias("categoryOneHot"))


def encoding_pipeline(col: str = "category", k: int = 15,
                      handle_invalid: str = "error") -> Pipeline:
    """Index (frequency order, ties alphabetical), one-hot without dropping a
    slot, and project onto the top ``k`` principal components (no centring).

    ``handle_invalid`` is the indexer's policy for NULL or unseen categories:
    ``error`` (default), ``skip`` the row, or ``keep`` it under an extra index.
    """
    return Pipeline(stages=[
        StringIndexer(inputCol=col, outputCol="categoryIndex",
                      stringOrderType="frequencyDesc", handleInvalid=handle_invalid),
        OneHotEncoder(inputCols=["categoryIndex"], outputCols=["categoryOneHot"],
                      dropLast=False),
        PCA(k=k, inputCol="categoryOneHot", outputCol="categoryPCA"),
    ])


def fit_encoding(df: DataFrame, col: str = "category", k: int = 15,
                 handle_invalid: str = "error") -> PipelineModel:
    """Fit the encoding pipeline (runs Spark jobs). Fails when there are fewer
    than ``k`` distinct categories: the indexer is fitted first and its label
    list gives the one-hot width before any projection is attempted."""
    indexer, encoder, pca = encoding_pipeline(col, k, handle_invalid).getStages()
    index_model = indexer.fit(df)
    if len(index_model.labels) < k:
        raise ValueError(f"{len(index_model.labels)} distinct categories, fewer than the "
                         f"{k} components asked for")
    indexed = index_model.transform(df)
    encoder_model = encoder.fit(indexed)
    pca_model = pca.fit(encoder_model.transform(indexed))
    return PipelineModel(stages=[index_model, encoder_model, pca_model])


def encoding_means(encoded: DataFrame) -> DataFrame:
    """One row: row count and element-wise means of the one-hot and PCA vectors,
    computed in one pass."""
    means = encoded.agg(
        F.count(F.lit(1)).alias("count_total"),
        Summarizer.mean(F.col("categoryOneHot")).alias("m1"),
        Summarizer.mean(F.col("categoryPCA")).alias("m2"),
    )
    return means.select(
        "count_total",
        vector_to_array("m1").alias("meanVector_categoryOneHot"),
        vector_to_array("m2").alias("meanVector_categoryPCA"),
    )
