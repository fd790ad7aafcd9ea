"""Duplicate detection and keyed merges.

Rows are compared whole. Maps are not comparable in Spark, so they are turned
into their ordered entry lists first; two rows are then equal exactly when the
resulting structs are equal (lists element by element, maps entry by entry in
stored order, NULL equal to NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def comparable_row(df: DataFrame) -> F.Column:
    """A struct of all columns with maps replaced by their entry lists."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.MapType):
            c = F.map_entries(c)
        cols.append(c.alias(f.name))
    return F.struct(*cols)


def restore_row(df: DataFrame, struct_col: str, schema: T.StructType) -> DataFrame:
    """Inverse of :func:`comparable_row` for a struct column named ``struct_col``."""
    cols = []
    for f in schema.fields:
        c = F.col(f"{struct_col}.{f.name}")
        if isinstance(f.dataType, T.MapType):
            c = F.map_from_entries(c).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys held by at least two rows: row count and count of distinct rows.

    Only the key column is shuffled for all rows; whole rows (with long texts)
    are shuffled only for keys that repeat, found by a semi-join.
    """
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2)
    rows = df.join(repeated.select(key), key, "left_semi")
    distinct = rows.groupBy(key).agg(F.count_distinct(comparable_row(df)).alias("n_distinct"))
    return repeated.join(distinct, key, "inner").select(key, "n_rows", "n_distinct")


def repeated_rows(df: DataFrame, cheap_key: list[str]) -> DataFrame:
    """Distinct rows occurring at least twice, with ``copies``.

    Whole rows (with long texts) are only grouped for the few rows whose cheap
    key already repeats: a first aggregate over the narrow key columns finds
    those candidates, and a semi-join keeps only them. The key columns must
    not be NULL.
    """
    candidates = df.groupBy(*cheap_key).count().where(F.col("count") >= 2).select(*cheap_key)
    subset = df.join(candidates, cheap_key, "left_semi")
    row = comparable_row(df)
    return subset.groupBy(row.alias("_row")).agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") >= 2)


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One whole row per key: the greatest row in a fixed total order of rows.

    Identical inputs always give identical picks, so re-running a merge with the
    same rows changes nothing. ``max`` is a partial aggregate, so a key held by
    a large share of the rows is reduced on each partition first.
    """
    picked = df.groupBy(key).agg(F.max(comparable_row(df)).alias("_row"))
    return restore_row(picked, "_row", df.schema)


def upsert(current: DataFrame | None, incoming: DataFrame, key: str) -> DataFrame:
    """Keyed merge: incoming rows (one per key) replace stored rows with the same
    key; stored rows with other keys are kept."""
    fresh = one_row_per_key(incoming, key)
    if current is None:
        return fresh
    kept = current.join(fresh.select(key), key, "left_anti")
    return kept.unionByName(fresh)
