"""Who rates what: rating histories, shared reviewers, the dense core of the
reviews and taste factors learned from them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.operators.baskets import BLOCK_ROWS, COUPLES, flat_baskets, stretches
from shelfwise.operators.ordering import numbered_in_order
from shelfwise.session import checkpointed

#: Reviewers from which a product counts as hot where couples of products are counted.
HOT_REVIEWERS = 10_000
#: Reviews for each part of the reviewers whose candidates are unfolded together.
PART_REVIEWS = 150_000


def _earlier_ratings(rated: DataFrame, key: str, name: str) -> DataFrame:
    """Per ``key`` and review time: count and mean of the ratings before that time.

    Ratings are first added up per time, so a window holds the review days of a
    key, not its reviews.
    """
    days = rated.groupBy(key, "unixReviewTime").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("overall").alias("_s"))
    before = Window.partitionBy(key).orderBy("unixReviewTime").rowsBetween(
        Window.unboundedPreceding, -1)
    return days.select(
        key, "unixReviewTime",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(f"{name}Count"),
        (F.sum("_s").over(before) / F.sum("_n").over(before)).alias(f"{name}Mean"))


def rating_history(review: DataFrame) -> DataFrame:
    """Every rated review with the earlier ratings of its product and its reviewer.

    Only strictly earlier review times count, so neither a review's own rating
    nor another one of the same day reaches its features.
    """
    rated = review.where(F.col("overall").isNotNull()).select(
        "reviewerID", "asin", "unixReviewTime", "overall")
    return rated.join(_earlier_ratings(rated, "asin", "product"), ["asin", "unixReviewTime"]).join(
        _earlier_ratings(rated, "reviewerID", "reviewer"), ["reviewerID", "unixReviewTime"]).select(
        *rated.columns, "productCount", "productMean", "reviewerCount", "reviewerMean")


def reviewed(review: DataFrame) -> DataFrame:
    """Every reviewer with every product they reviewed, once. Whoever joins these by product
    shares one shuffle of them, as long as no further filter sets the plans apart."""
    return review.select("reviewerID", "asin").where(F.col("asin").isNotNull()).distinct()


def _best(a: np.ndarray, b: np.ndarray, n_shared: np.ndarray, similarity: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` best partners ``b`` of each ``a``."""
    order = np.lexsort((b, -n_shared, -similarity, a))
    own = a[order]
    order = order[np.arange(len(own)) - np.searchsorted(own, own) < k]
    return pa.RecordBatch.from_arrays([pa.array(c[order]) for c in (a, b, n_shared, similarity)], names=["a", "b", "n_shared", "similarity"])


def _partners(flat: np.ndarray, lengths: np.ndarray, block: int, blocks: int, hot: int,
              size_of: Callable[[np.ndarray], np.ndarray], k: int) -> Iterator[pa.RecordBatch]:
    """Best partners of the products in ``block``, and what those are to the products from number ``hot`` on."""
    starts = np.cumsum(lengths) - lengths
    basket = np.repeat(np.arange(len(lengths)), lengths)
    at = np.flatnonzero((flat % blocks == block) & ((flat < hot) | (flat[starts] >= hot)[basket]))
    at = at[np.argsort(flat[at], kind="stable")]
    couples = np.cumsum(lengths[basket[at]])
    last = np.append(np.flatnonzero(np.diff(flat[at])), len(at) - 1)  # of each product
    for own in np.split(at, last[:-1][np.diff(couples[last] // COUPLES) > 0] + 1):
        n = lengths[basket[own]]
        a, b = np.repeat(flat[own], n).astype(np.int64), flat[stretches(starts[basket[own]], n)]
        both, n_shared = np.unique((a << 32 | b)[a != b], return_counts=True)
        a, b = both >> 32, both & 0xFFFFFFFF
        similarity = n_shared / (size_of(a) + size_of(b) - n_shared)
        yield _best(a, b, n_shared, similarity, k)
        back = (a < hot) & (b >= hot)
        yield _best(b[back], a[back], n_shared[back], similarity[back], k)


def co_reviewed(review: DataFrame, k: int = 10) -> DataFrame:
    """Per product, the ``k`` products whose sets of reviewers are most similar to
    its own (shared reviewers over reviewers of either).

    Products are numbered from the least to the most reviewed and dealt to blocks. A
    reviewer's products go to each block that has one of them, where couples are counted
    and ranked at once, so no table of couples is shuffled. Products with more than
    ``HOT_REVIEWERS`` reviewers would bring most reviews to one block: their couples are
    counted in the blocks of the other products, and only those among themselves in their own.
    """
    products = numbered_in_order(reviewed(review).groupBy("asin").agg(F.count(F.lit(1)).alias("n")), ["n", "asin"], "no")
    # One row for each number of reviewers that occurs: few, as their sum is at most the reviews.
    sizes = products.groupBy("n").agg(F.min("no").alias("first"), F.count(F.lit(1)).alias("products")).orderBy("n").collect()
    firsts, counts = np.array([r["first"] for r in sizes]), np.array([r["n"] for r in sizes])
    hot = min((r["first"] for r in sizes if r["n"] > HOT_REVIEWERS), default=sum(r["products"] for r in sizes))
    # A long basket goes to almost every block, so their number grows with the root of the reviews only.
    rows = sum(r["n"] * r["products"] for r in sizes)
    blocks = rows // max(BLOCK_ROWS, math.isqrt(rows * BLOCK_ROWS // 20)) + 1

    def partners(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size_of = lambda no: counts[np.searchsorted(firsts, no, side="right") - 1]
        yield from _partners(*flat_baskets(batches), key[0].as_py(), blocks, hot, size_of, k)

    def blocks_of(items: Column, all_hot: bool) -> Column:
        return F.transform(F.array_distinct(F.transform(items, lambda x: x % blocks)),
                           lambda x: F.struct(x.alias("block"), F.lit(all_hot).alias("all_hot")))

    # Reviews without a reviewer are no one person's, so they make no basket. Repeated reviews
    # only meet in the baskets, which saves a shuffle that would drop them earlier.
    no = F.when(F.col("reviewerID").isNotNull(), F.col("no"))
    baskets = review.select("reviewerID", "asin").join(products.select("asin", "no"), "asin").groupBy("reviewerID").agg(
        F.sort_array(F.collect_set(no)).alias("items")).where(F.size("items") > 1).select(
        "items", F.filter("items", lambda x: x < hot).alias("others"), F.filter("items", lambda x: x >= hot).alias("hot"))
    among_hot = F.when(F.size("hot") > 1, F.col("hot")).otherwise(F.array().cast("array<int>"))
    parts = baskets.select("items", "hot", F.explode(F.concat(blocks_of(F.col("others"), False), blocks_of(among_hot, True))).alias("to")).select(
        "to.block", F.when(F.col("to.all_hot"), F.col("hot")).otherwise(F.col("items")).alias("items"))
    found = parts.groupBy("block").applyInArrow(partners, "a long, b long, n_shared long, similarity double")
    # Products that tie have equally many reviewers, so their numbers are in the order of their keys.
    best = Window.partitionBy("a").orderBy(F.desc("similarity"), F.desc("n_shared"), "b")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(products.select(F.col("no").cast("long").alias("a"), "asin"), "a").join(
        products.select(F.col("no").cast("long").alias("b"), F.col("asin").alias("similar_asin")), "b").select(
        "asin", "rank", "similar_asin", "n_shared", "similarity")


def recommended(review: DataFrame, similar: DataFrame, k: int = 10) -> DataFrame:
    """Per reviewer, the ``k`` products with the highest summed similarity to those they
    reviewed, among all that :func:`co_reviewed` lists and they have not reviewed.

    Each reviewed product brings its list to the reviewer in one row. Candidates are only
    unfolded, added up and ranked there, so they are never shuffled one by one.
    """
    own = reviewed(review)
    lists = similar.groupBy("asin").agg(F.collect_list(F.struct("similar_asin", "similarity")).alias("of")).select(
        "asin", F.col("of.similar_asin").alias("others"), F.col("of.similarity").alias("similarities"))
    parts = max(review.sparkSession.sparkContext.defaultParallelism, review.count() // PART_REVIEWS + 1)
    entry = lambda asin, similarity: F.struct(asin.alias("asin"), similarity.alias("similarity"))
    itself = F.array(entry(F.col("asin"), F.lit(None).cast("double")))
    listed = F.coalesce(F.zip_with("others", "similarities", entry), F.array().cast("array<struct<asin:string,similarity:double>>"))
    scores = own.join(lists, "asin", "left").repartition(parts, "reviewerID").select(
        "reviewerID", F.inline(F.concat(itself, listed))).groupBy("reviewerID", "asin").agg(
        F.round(F.sum("similarity"), 9).alias("score"), F.max(F.col("similarity").isNull()).alias("reviewed"))
    # Reviews without a reviewer are no one person's, so they rule nothing out.
    new = scores.where(F.col("score").isNotNull() & (~F.col("reviewed") | F.col("reviewerID").isNull()))
    best = Window.partitionBy("reviewerID").orderBy(F.desc("score"), "asin")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "reviewerID", "rank", "asin", "score")


def dense_core(review: DataFrame, k: int = 4) -> DataFrame:
    """The largest set of (reviewer, product) pairs in which every reviewer has at
    least ``k`` products and every product at least ``k`` reviewers.

    Sparse reviewers and products are dropped in turn until none is left, since
    each drop can make others sparse. Every round is written to the checkpoint
    folder, so later rounds do not repeat earlier ones.
    """
    core = checkpointed(review.groupBy("reviewerID", "asin").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("overall").alias("mean_rating")))
    size = core.count()
    while size:
        smaller = core
        for side in ("reviewerID", "asin"):
            dense = smaller.groupBy(side).count().where(F.col("count") >= k)
            smaller = smaller.join(dense, side, "left_semi")
        core = checkpointed(smaller.select(core.columns))
        before, size = size, core.count()
        if size == before:
            break
    return core


def numbered(df: DataFrame, key: str, name: str) -> DataFrame:
    """The distinct values of ``key`` with gapless numbers from 0 in column ``name``.

    Rows are numbered within their partition; the partitions' sizes (one row
    each) then give every partition its first number.
    """
    rows = checkpointed(df.select(key).distinct().withColumn("_at", F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright("_at", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(starts), "_part").select(
        key, (F.col("_start") + within).cast("int").alias(name))


def latest_held_out(review: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rated (reviewer, product) pairs, cut into the latest one of every reviewer
    with at least two, and all others. Of several latest the greatest product
    key counts."""
    pairs = review.where(F.col("overall").isNotNull()).groupBy("reviewerID", "asin").agg(
        F.avg("overall").alias("overall"), F.max("unixReviewTime").alias("_time"))
    last = pairs.groupBy("reviewerID").agg(
        F.max(F.struct("_time", "asin", "overall")).alias("_last"), F.count(F.lit(1)).alias("_n"))
    held = last.where(F.col("_n") >= 2).select("reviewerID", "_last.asin", "_last.overall")
    rest = pairs.drop("_time").join(held, ["reviewerID", "asin"], "left_anti")
    return held, rest


def fit_taste_factors(ratings: DataFrame, rank: int = 10, seed: int = 42) -> ALSModel:
    """Factorise ``overall`` by the numbers ``reviewer_no`` and ``product_no``."""
    als = ALS(userCol="reviewer_no", itemCol="product_no", ratingCol="overall", rank=rank,
              regParam=0.1, seed=seed, checkpointInterval=5)
    return als.fit(ratings)


def predicted_or_null(prediction: str = "prediction") -> Column:
    """A factor model's estimate; NULL in place of NaN where a side is unknown."""
    c = F.col(prediction)
    return F.when(~F.isnan(c), c.cast("double"))
