"""Row validation: tag each row with the first rule it breaks, or NULL.

Rules are plain column expressions evaluated in order by one ``CASE``, so
validation is a single projection inside the scan's generated code. Callers
split the tagged rows into a clean table and a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import review_time_text


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose predicate is true; NULL when none is."""
    expr = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _bad_number(c: Column) -> Column:
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def product_rules() -> list[tuple[str, Column]]:
    asin, price = F.col("asin"), F.col("price")
    return [
        ("bad_key", asin.isNull() | ~asin.rlike("^[0-9A-Z]{10}$") | (F.length(asin) != 10)),
        ("bad_price", price.isNotNull() & ((price < 0) | _bad_number(price))),
    ]


def review_rules() -> list[tuple[str, Column]]:
    overall, helpful = F.col("overall"), F.col("helpful")
    valid_ratings = [F.lit(float(v)) for v in (1, 2, 3, 4, 5)]
    bad_helpful = (
        helpful.isNull()
        | (F.size(helpful) != 2)
        | F.exists(helpful, lambda x: x.isNull())
        | (F.get(helpful, 0) < 0)
        | (F.get(helpful, 0) > F.get(helpful, 1))
    )
    return [
        ("bad_rating", overall.isNotNull() & ~overall.isin(*valid_ratings)),
        ("bad_helpful", bad_helpful),
        ("bad_time", F.col("reviewTime").isNull() | F.col("unixReviewTime").isNull()
         | (F.col("reviewTime") != review_time_text("unixReviewTime"))),
    ]


def tag(df: DataFrame, rules: list[tuple[str, Column]], out: str = "reason") -> DataFrame:
    return df.withColumn(out, first_failure(rules))


def majority_width(train: DataFrame, col: str = "features") -> DataFrame:
    """One row, ``W``: the vector length found in most rows with a vector
    (smaller on a tie)."""
    counts = train.where(F.col(col).isNotNull()).groupBy(F.size(col).alias("W")).count()
    return counts.orderBy(F.col("count").desc(), F.col("W").asc()).limit(1).select("W")


def feature_rules(width: Column) -> list[tuple[str, Column]]:
    overall, feats = F.col("overall"), F.col("features")
    bad_vector = (
        feats.isNull()
        | (F.size(feats) != width)
        | F.exists(feats, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    )
    return [
        ("bad_label", overall.isNull() | _bad_number(overall)),
        ("bad_vector", bad_vector),
        ("repeated_id", F.col("_id_rows") > 1),
    ]


def feature_table_failures(train: DataFrame, test: DataFrame) -> DataFrame:
    """Failing example rows of both feature tables: source, row_id, first reason.

    ``repeated_id`` needs how often each id occurs across both tables. Vectors are
    checked first and left behind, and only repeated ids are joined back, so no
    vector is shuffled and the joined side is normally tiny.
    """
    both = train.withColumn("source", F.lit("train")).unionByName(
        test.withColumn("source", F.lit("test")))
    repeated = (both.groupBy("row_id").agg(F.count(F.lit(1)).alias("_id_rows"))
                .where("_id_rows > 1 AND row_id IS NOT NULL"))
    width = majority_width(train)
    *row_rules, repeated_rule = feature_rules(F.col("W"))
    checked = tag(both.crossJoin(F.broadcast(width)), row_rules).select("source", "row_id", "reason")
    tagged = tag(checked.join(repeated, "row_id", "left"), [repeated_rule], "_repeated")
    tagged = tagged.withColumn("reason", F.coalesce("reason", "_repeated"))
    return tagged.where(F.col("reason").isNotNull()).select("source", "row_id", "reason")
