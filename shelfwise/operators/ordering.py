"""Order statistics that stay distributed when one group holds most rows.

A plain window partitioned by a group sends all of a group's rows to one task.
Here rows are first aggregated to distinct values, and prefix counts are
computed in two levels (coarse buckets, then values inside a bucket), so every
window works on a bounded number of rows: buckets per group, or distinct values
per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.session import checkpointed


def rank_within_group(df: DataFrame, group: str, value: str, bucket_bits: int = 11) -> DataFrame:
    """Add ``n_in_group`` and ``rank_pos`` (1 + rows of the group with a strictly
    smaller integral ``value``) to every row of ``df``.

    Rows with NULL ``group`` or ``value`` are expected to be filtered out first.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_b", F.shiftright(F.col(value).cast("long"), bucket_bits))
    buckets = counts.groupBy(group, "_b").agg(F.sum("_n").alias("_bn"))
    by_bucket = Window.partitionBy(group).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    buckets = buckets.select(
        group, "_b",
        (F.sum("_bn").over(by_bucket) - F.col("_bn")).alias("_before_bucket"),
        F.sum("_bn").over(whole).alias("n_in_group"),
    )
    in_bucket = Window.partitionBy(group, "_b").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    positions = counts.select(
        group, value, "_b",
        (F.sum("_n").over(in_bucket) - F.col("_n")).alias("_before_value"),
    ).join(buckets, [group, "_b"]).select(
        group, value, "n_in_group",
        (F.col("_before_bucket") + F.col("_before_value") + 1).alias("rank_pos"),
    )
    return df.join(positions, [group, value], "inner")


def numbered_in_order(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """``df`` with gapless numbers from 0 by ascending ``order`` in the int column ``name``.

    Rows are sorted across partitions and numbered within them; the partitions' sizes
    (one row each) then give every partition its first number.
    """
    rows = checkpointed(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright("_at", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(starts), "_part").select(
        *df.columns, (F.col("_start") + within).cast("int").alias(name))
