"""When a level changed for good: the best single split of dated values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Sums of squares this close, as a share, count as equal.
SAME = 1e-9


def shift_points(rows: DataFrame, key: str, least: int = 10) -> DataFrame:
    """Per ``key``, the ``day`` that best splits its ``value`` rows into those before and
    those from that day on.

    The best split leaves the smallest sum of squared differences to the mean of each side;
    of equal ones the earliest. Keys with fewer than ``least`` rows, one day or one value are
    left out. ``strength`` is the share of the squared differences to the overall mean that the
    split removes.

    Rows are added up per day first, and all splits follow from running sums over the days.
    """
    days = rows.groupBy(key, "day").agg(F.count("value").alias("n"), F.sum("value").alias("s"), F.sum(F.col("value") ** 2).alias("q"),
                                        F.min("value").alias("low"), F.max("value").alias("high"))
    all_days = W.partitionBy(key)
    before = all_days.orderBy("day").rowsBetween(W.unboundedPreceding, -1)
    sums = days.select(
        key, "day", F.sum("n").over(before).alias("n_before"), F.sum("s").over(before).alias("s_before"),
        F.sum("n").over(all_days).alias("n_all"), F.sum("s").over(all_days).alias("s_all"), F.sum("q").over(all_days).alias("q_all"),
        F.min("low").over(all_days).alias("low"), F.max("high").over(all_days).alias("high"))
    n_after, s_after = F.col("n_all") - F.col("n_before"), F.col("s_all") - F.col("s_before")
    splits = (sums.where((F.col("n_before") > 0) & (F.col("n_all") >= least) & (F.col("low") < F.col("high")))
              .withColumn("n_after", n_after).withColumn("s_after", s_after)
              .withColumn("left", F.greatest(F.lit(0.0), F.col("q_all") - F.col("s_before") ** 2 / F.col("n_before") - F.col("s_after") ** 2 / F.col("n_after")))
              .withColumn("total", F.col("q_all") - F.col("s_all") ** 2 / F.col("n_all"))
              .withColumn("least_left", F.min("left").over(all_days)))
    best = splits.where(F.col("left") <= F.col("least_left") * (1 + SAME)).groupBy(key).agg(
        F.min_by(F.struct("day", "n_before", "s_before", "n_after", "s_after", "left", "total"), "day").alias("b"))
    return best.select(
        key, F.col("b.day").alias("shift_day"), "b.n_before", (F.col("b.s_before") / F.col("b.n_before")).alias("mean_before"),
        "b.n_after", (F.col("b.s_after") / F.col("b.n_after")).alias("mean_after"), (1 - F.col("b.left") / F.col("b.total")).alias("strength"))
