"""Jobs on how reviews develop over time: lasting changes of ratings, and active reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import utc_date
from shelfwise.operators import periods, shifts
from shelfwise.session import run_folder
from shelfwise.sources.sinks import write_version
from shelfwise.sources.tables import read_table


def rating_shift_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the day from which its ratings settled at another level, as after a
    redesign or a change of supplier, and how marked the change is."""
    rated = read_table(spark, data_dir, "review").where(F.col("overall").between(1, 5))
    found = shifts.shift_points(rated.select("asin", utc_date("unixReviewTime").alias("day"), F.col("overall").alias("value")), "asin")
    return found


def distinct_reviewers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and active reviewers per month, of the twelve months that end with it, and so
    far. One summary per review day is saved; all periods are answered from those alone."""
    days = periods.daily_summaries(read_table(spark, data_dir, "review"), utc_date("unixReviewTime"), "reviewerID")
    saved = write_version(spark, days, f"{run_folder(spark, 'summaries', data_dir)}/reviewers_by_day", keep=2)
    return periods.monthly_actives(spark.read.schema(days.schema).parquet(saved)).withColumnRenamed("n_rows", "n_reviews")


# ---- SQL (DuckDB) stating the same results, used by the tests ----

RATING_SHIFT_POINTS_SQL = """
WITH r AS (SELECT asin, DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS day, overall AS v FROM review WHERE overall BETWEEN 1 AND 5),
a AS (SELECT asin, count(*) AS n, sum(v) AS s, sum(v * v) AS q FROM r GROUP BY asin HAVING count(*) >= 10 AND min(v) < max(v) AND min(day) < max(day)),
d AS (SELECT DISTINCT asin, day FROM r),
b AS (SELECT d.asin, d.day, count(*) AS n, sum(v) AS s FROM d JOIN r ON r.asin = d.asin AND r.day < d.day GROUP BY ALL),
x AS (SELECT asin, b.day, b.n, b.s, a.n - b.n AS m, a.s - b.s AS t, q - b.s * b.s / b.n - (a.s - b.s) * (a.s - b.s) / (a.n - b.n) AS e, q - a.s * a.s / a.n AS total
      FROM b JOIN a USING (asin))
SELECT asin, day AS shift_day, n AS n_before, s / n AS mean_before, m AS n_after, t / m AS mean_after, 1 - e / total AS strength
FROM (SELECT *, min(e) OVER (PARTITION BY asin) AS best FROM x) WHERE e <= best * (1 + 1e-9) + 1e-12
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY day) = 1
"""
