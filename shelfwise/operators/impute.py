"""Imputation of missing prices and titles.

The fill statistics (mean and approximate median) come from one global
aggregate over the whole table. That one-row result is attached with a
broadcast cross join, which is bounded by construction (exactly one row), so
the fill happens inside the same whole-stage-generated projection as the scan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy_for(relative_error: float) -> int:
    """``percentile_approx`` accuracy giving at most ``relative_error`` rank error."""
    return max(1, int(math.ceil(1.0 / relative_error)))


def fill_statistics(df: DataFrame, col: str, relative_error: float = 0.01) -> DataFrame:
    """One row: ``fill_mean`` and ``fill_median`` (an actual value whose rank is
    within ``relative_error * n`` of the middle) of the non-NULL values."""
    return df.agg(
        F.avg(col).alias("fill_mean"),
        F.percentile_approx(col, 0.5, accuracy_for(relative_error)).alias("fill_median"),
    )


def impute_text(col: str, fill: str = "unknown") -> F.Column:
    """``fill`` when the text is NULL or '', else the text unchanged (no trimming)."""
    c = F.col(col)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(fill)).otherwise(c)


def imputed_product_features(product: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per catalogue row: price filled with the mean and with the approximate
    median, and title filled with 'unknown'. Prices are widened to double
    before any statistic is taken."""
    priced = product.select("asin", F.col("price").cast("double").alias("price"), "title")
    stats = fill_statistics(priced, "price", relative_error)
    return priced.crossJoin(F.broadcast(stats)).select(
        "asin",
        F.coalesce("price", "fill_mean").alias("meanImputedPrice"),
        F.coalesce("price", "fill_median").alias("medianImputedPrice"),
        impute_text("title").alias("unknownImputedTitle"),
    )
