"""Distinct counts of any period from small summaries of each day.

A summary is a sketch of the day's keys. Sketches of several days merge into one of all
their keys, in which a key of several days counts once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's registers: a standard error of about 0.8 %.
LG_REGISTERS = 14


def daily_summaries(rows: DataFrame, day: F.Column, key: str) -> DataFrame:
    """``day``, ``n_rows`` and the ``keys`` sketch of each day."""
    return rows.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg(key, LG_REGISTERS).alias("keys"))


def distinct_between(summaries: DataFrame, first: date, last: date) -> int:
    """Distinct keys, about, from ``first`` to ``last``, both included."""
    merged = summaries.where(F.col("day").between(first, last)).agg(F.hll_union_agg("keys").alias("keys"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("keys"), F.lit(0)).alias("n")).first()["n"]


def monthly_actives(summaries: DataFrame) -> DataFrame:
    """Per calendar ``month`` with rows: ``n_rows`` and the distinct keys of the month, of the
    twelve months that end with it, and of all months so far.

    Days merge into months first, so the windows see one row per month.
    """
    months = summaries.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("keys").alias("keys"))
    number = F.year("month") * 12 + F.month("month")
    in_order = W.orderBy("number")
    merged = lambda window: F.hll_sketch_estimate(F.hll_union_agg("keys").over(window))
    return months.withColumn("number", number).select(
        "month", "n_rows", F.hll_sketch_estimate("keys").alias("est_month"), merged(in_order.rangeBetween(-11, 0)).alias("est_year"),
        merged(in_order.rangeBetween(W.unboundedPreceding, 0)).alias("est_so_far"))
