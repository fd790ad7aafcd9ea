"""Bursts of reviews per product, kept current from the review stream.

The stream keeps one row per product, day and reviewer. Runs of neighbouring days are
formed from the days of each product when the result is read, so a late review that
closes the gap between two runs makes them one, whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.functions.dates import utc_date
from shelfwise.session import ROCKSDB_STATE, run_folder, session_settings
from shelfwise.sources.tables import table_path
from shelfwise.streaming.reviews import compact, current_table, review_stream, run_upserting_aggregate

#: Most days between neighbouring reviews of a run.
GAP_DAYS = 3
#: Fewest reviewers of a burst, and how many times the product's usual reviews a day it has.
LEAST_REVIEWERS, TIMES_USUAL = 3, 3


def _per_day(visits: DataFrame) -> DataFrame:
    return visits.groupBy("asin", "day").agg(F.sum("n_reviews").alias("n_reviews"), F.count("reviewerID").alias("n_visits"))


def bursts(visits: DataFrame) -> DataFrame:
    """Bursts among ``visits`` (``asin``, ``day``, ``reviewerID``, ``n_reviews``), one row
    per product, day and reviewer.

    Windows see one row per day of a product, however many reviews it has, and reviewers
    are counted only for runs that are dense enough and have enough visits. Visits are
    grouped and joined by product and day, so those of a popular product stay spread out.
    """
    visits = visits.where(F.col("asin").isNotNull())
    dated, undated = visits.where(F.col("day").isNotNull()), visits.where(F.col("day").isNull())
    # Undated reviews count among the product's usual ones, but are in no run.
    days = _per_day(dated).unionByName(_per_day(undated))
    by_day = W.partitionBy("asin").orderBy("day")
    starts = F.coalesce(F.date_diff("day", F.lag("day").over(by_day)) > GAP_DAYS, F.lit(True))
    runs = (days.withColumn("start", F.when(starts, F.col("day")))
            .withColumn("first_day", F.max("start").over(by_day))
            .groupBy("asin", "first_day").agg(
                F.max("day").alias("last_day"), F.sum("n_reviews").alias("n_reviews"), F.sum("n_visits").alias("n_visits")))
    of_asin = W.partitionBy("asin")
    length = F.date_diff("last_day", "first_day") + 1
    span = F.date_diff(F.max("last_day").over(of_asin), F.min("first_day").over(of_asin)) + 1
    # Whole numbers, so that a run of exactly the limit counts.
    dense = (runs.withColumn("here", F.col("n_reviews") * span).withColumn("usual", F.sum("n_reviews").over(of_asin) * length)
             .where((F.col("here") >= TIMES_USUAL * F.col("usual")) & (F.col("n_visits") >= LEAST_REVIEWERS)))
    dense_days = dense.select("asin", "first_day", "last_day", (F.col("here") / F.col("usual")).alias("times_usual"),
                              F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return (dated.join(dense_days, ["asin", "day"]).groupBy("asin", "first_day", "last_day", "times_usual")
            .agg(F.sum("n_reviews").alias("n_reviews"), F.count_distinct("reviewerID").alias("n_reviewers"))
            .where(F.col("n_reviewers") >= LEAST_REVIEWERS)
            .select("asin", "first_day", "last_day", "n_reviews", "n_reviewers", "times_usual"))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days in which a product got at least three times its usual reviews a day,
    from three or more reviewers: campaigns, or sudden fame."""
    folder = f"{run_folder(spark, 'streams', data_dir)}/review_bursts"
    visits = review_stream(spark, table_path(data_dir, "review")).groupBy(
        F.struct("asin", utc_date("unixReviewTime").alias("day"), "reviewerID").alias("visit")).agg(F.count(F.lit(1)).alias("n_reviews"))
    with session_settings(spark, ROCKSDB_STATE):
        run_upserting_aggregate(visits, folder, "review_bursts")
    schema = "visit struct<asin:string,day:date,reviewerID:string>, n_reviews bigint"
    compact(spark, folder, "visit", schema)
    return bursts(current_table(spark, folder, "visit", schema, near=("asin", "day")))


REVIEW_BURSTS_SQL = """
WITH d AS (SELECT asin, CAST(make_timestamp(unixReviewTime * 1000000) AS DATE) AS day, reviewerID FROM review),
g AS (SELECT DISTINCT asin, day FROM d),
s AS (SELECT *, CASE WHEN day - lag(day) OVER w <= 3 THEN 0 ELSE 1 END AS fresh FROM g WINDOW w AS (PARTITION BY asin ORDER BY day)),
r AS (SELECT asin, day, sum(fresh) OVER (PARTITION BY asin ORDER BY day) AS run FROM s),
b AS (SELECT asin, run, min(day) AS first_day, max(day) AS last_day, count(*) AS n_reviews, count(DISTINCT reviewerID) AS n_reviewers
      FROM d JOIN r USING (asin, day) GROUP BY asin, run),
p AS (SELECT asin, count(*) AS total, max(day) - min(day) + 1 AS span FROM d GROUP BY asin)
SELECT asin, first_day, last_day, n_reviews, n_reviewers, n_reviews * span / ((last_day - first_day + 1) * total) AS times_usual
FROM b JOIN p USING (asin) WHERE n_reviewers >= 3 AND n_reviews * span >= 3 * (last_day - first_day + 1) * total
"""
