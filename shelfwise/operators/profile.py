"""Profiling: previews, key lookups, column profiles and value distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def preview(df: DataFrame, col: str, n: int = 5) -> DataFrame:
    """The ``n`` smallest values of ``col`` in binary order, repeats included,
    with their 1-based position. A distributed top-n: each partition keeps its
    own n smallest before the merge."""
    top = df.select(col).orderBy(F.col(col).asc()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col(col).asc())).cast("int").alias("pos"), col)


def lookup(df: DataFrame, col: str, key) -> DataFrame:
    """Every row whose ``col`` equals ``key`` exactly, repeats included."""
    return df.where(F.col(col) == F.lit(key))


def _empty_check(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return c == F.lit("")
    if isinstance(field.dataType, (T.ArrayType, T.MapType)):
        return F.size(c) == 0
    return F.lit(False)


def _short_key(field: T.StructField) -> F.Column:
    """The column, with texts of 64 characters or more replaced by their SHA-256
    digest. All digests have 64 characters, so none equals a text that stays."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return F.when(F.length(c) >= 64, F.sha2(c, 256)).otherwise(c)
    return c


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, empties ('' or empty list or map) and
    exact distinct non-NULL values (NULL for nested columns).

    All counts come from a single aggregate over the table, which shuffles
    digests in place of long texts.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n{i}"))
        aggs.append(F.count_if(F.coalesce(_empty_check(f), F.lit(False))).alias(f"e{i}"))
        if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            aggs.append(F.count_distinct(_short_key(f)).alias(f"d{i}"))
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        nested = isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"n{i}").alias("n_null"),
            F.col(f"e{i}").alias("n_empty"),
            (F.lit(None).cast("long") if nested else F.col(f"d{i}")).alias("n_distinct"),
        ))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def value_distribution(df: DataFrame, col: str) -> DataFrame:
    """Rows per distinct value (NULL is a value of its own) and share of all rows."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n_reviews"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        col, "n_reviews", (F.col("n_reviews") / F.col("_total")).alias("share"))
