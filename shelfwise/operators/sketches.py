"""Approximate statistics: quantiles, distinct counts and heavy hitters.

All are mergeable aggregates, computed partially on each partition and merged
after the shuffle, so a hot group never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.impute import accuracy_for


def approx_median(df: DataFrame, col: str, relative_error: float = 0.01) -> DataFrame:
    """One row: ``median_price`` (an element within the rank bound) and
    ``n_prices`` (exact count of non-NULL values)."""
    return df.agg(
        F.percentile_approx(col, 0.5, accuracy_for(relative_error)).alias("median_price"),
        F.count(col).alias("n_prices"),
    )


def grouped_quartiles(df: DataFrame, group: str, col: str,
                      relative_error: float = 0.01) -> DataFrame:
    """Per group with at least one value: exact count and approximate quartiles."""
    q = F.percentile_approx(col, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)),
                            accuracy_for(relative_error))
    return df.where(F.col(col).isNotNull()).groupBy(group).agg(
        F.count(col).alias("n_priced"), q.alias("q")
    ).select(group, "n_priced", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
             F.col("q")[2].alias("q75"))


def approx_distinct_per_key(df: DataFrame, key: str, col: str,
                            lg_k: int = 12) -> DataFrame:
    """Per key: exact row count and a HyperLogLog estimate of distinct ``col``.

    ``lg_k`` 12 gives 4096 registers (standard error about 1.6%). The sketch
    lists its first values, so small counts are exact.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).alias("est_reviewers"),
    )


def heavy_hitters(df: DataFrame, key: str, support: float = 0.01) -> DataFrame:
    """Keys holding at least ``support`` of all rows, with their counts.

    Counts come from a partial aggregation per key, which is exact and so meets
    any error bound; the total is a one-row aggregate attached by a broadcast
    cross join (bounded: one row).
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("est_reviews"))
    total = df.agg(F.count(F.lit(1)).alias("n_total"))
    return counts.crossJoin(F.broadcast(total)).where(
        F.col("est_reviews") >= F.lit(support) * F.col("n_total")
    ).select(key, "est_reviews")
