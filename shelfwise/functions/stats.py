"""Aggregate expressions shared by the summary reports.

Each is an ordinary aggregate ``Column``; several of them placed in one
``agg`` are computed in a single pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_count() -> Column:
    """All rows, NULLs and repeats included."""
    return F.count(F.lit(1))


def column_mean(col: str) -> Column:
    """Mean of the non-NULL values."""
    return F.avg(col)


def column_variance(col: str) -> Column:
    """Sample variance (divisor n-1) of the non-NULL values; NULL below two values."""
    return F.var_samp(col)


def null_count(col: str) -> Column:
    return F.count_if(F.col(col).isNull())


def distinct_count(col: str) -> Column:
    """Exact number of distinct non-NULL values."""
    return F.count_distinct(F.col(col))


def match_count(col: str, value) -> Column:
    """Rows whose value equals ``value`` exactly."""
    return F.count_if(F.col(col) == F.lit(value))


def summary_aggs(name: str) -> list[Column]:
    """``mean_<name>``, ``variance_<name>`` (sample, NULL below two values) and
    ``numNulls_<name>`` of a column, meant to sit together in one ``agg``."""
    return [
        column_mean(name).alias(f"mean_{name}"),
        column_variance(name).alias(f"variance_{name}"),
        null_count(name).alias(f"numNulls_{name}"),
    ]
