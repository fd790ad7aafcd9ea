"""Per-product rating aggregates and the joins that attach them to catalogue rows.

Reviews are always aggregated per product key *before* any join, so the join
sees one row per key: a product holding a large share of all reviews is folded
by the partial (map-side) aggregation and never becomes a hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def review_stats(review: DataFrame, key: str = "asin", rating: str = "overall") -> DataFrame:
    """One row per key: ``n_reviews`` (rows), ``n_rated`` (non-NULL ratings),
    ``rating_sum`` and ``meanRating``."""
    return review.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(rating).alias("n_rated"),
        F.sum(rating).alias("rating_sum"),
        F.avg(rating).alias("meanRating"),
    )


def rating_features(product: DataFrame, review: DataFrame, key: str = "asin",
                    rating: str = "overall") -> DataFrame:
    """Per catalogue row: ``meanRating`` and ``countRating`` of its product.

    A product without reviews gets NULL in both; one whose ratings are all NULL
    gets count 0 and a NULL mean. Reviews of unknown products are ignored.
    Catalogue rows are kept as they are, repeats included (left join).
    """
    stats = review.groupBy(key).agg(
        F.avg(rating).alias("meanRating"),
        F.count(rating).alias("countRating"),
    )
    return product.select(key).join(stats, key, "left")


def grouped_rating_summary(members: DataFrame, review: DataFrame, group: str,
                           key: str = "asin") -> DataFrame:
    """Per group of products: distinct products, reviews, rated reviews, mean rating.

    ``members`` holds ``(group, key)`` pairs. Each review counts once per group
    its product belongs to. Reviews are pre-aggregated per key, then joined to
    the distinct membership pairs, then summed per group.
    """
    pairs = members.select(group, key).distinct()
    stats = review_stats(review, key)
    joined = pairs.join(stats, key, "left")
    return joined.groupBy(group).agg(
        F.count(key).alias("n_products"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("long").alias("n_reviews"),
        F.coalesce(F.sum("n_rated"), F.lit(0)).cast("long").alias("n_rated"),
        F.try_divide(F.sum("rating_sum"), F.sum("n_rated")).alias("mean_rating"),
    )
