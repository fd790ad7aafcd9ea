"""Jobs that prepare and train rating models on the raw reviews: histories,
similar products, the dense core, taste factors and a model scored on later
reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions.text import word_count
from shelfwise.operators import itemsets, recommend, regression
from shelfwise.plans._io import saved_report, saved_table
from shelfwise.plans.models import DEPTHS
from shelfwise.plans.reports import catalogue_features_of
from shelfwise.session import checkpointed, ensure_checkpoint_dir, run_folder
from shelfwise.sources.sinks import save_model
from shelfwise.sources.tables import read_table

#: Number features of an example; a missing value becomes -1, which none of them takes.
NUMBERS = ("productCount", "productMean", "reviewerCount", "reviewerMean", "bestSalesRank",
           "countAlsoViewed", "meanPriceAlsoViewed", "meanImputedPrice", "medianImputedPrice")


#: Fewest examples in a leaf of the rating tree, tried together with its depth. Single
#: ratings say little about the next one, so small leaves learn noise.
LEAF_EXAMPLES = (30, 100, 300, 1000)


def _review(spark, data_dir):
    return read_table(spark, data_dir, "review")


def rating_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated review, count and mean of the earlier ratings of its product and
    of its reviewer; written as a table."""
    return saved_table(spark, data_dir, "rating_history_features",
                       recommend.rating_history(_review(spark, data_dir)))


def co_reviewed_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per reviewed product, the ``k`` products whose reviewers overlap most with its own."""
    return recommend.co_reviewed(_review(spark, data_dir), k)


def frequent_product_sets(spark: SparkSession, data_dir: str, least: int = 10) -> DataFrame:
    """Products that at least ``least`` reviewers all reviewed, as rules that say which
    product goes with which others, and how much more often than by chance."""
    return itemsets.frequent_rules(_review(spark, data_dir), "reviewerID", "asin", least)


def reviewer_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per reviewer, the ``k`` products most similar to those they reviewed and new to them."""
    review = _review(spark, data_dir)
    return recommend.recommended(review, recommend.co_reviewed(recommend.reviewed(review), 10), k)


def review_core(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The dense core of the reviews, in which every reviewer and every product has
    at least ``k`` partners."""
    return recommend.dense_core(_review(spark, data_dir), k)


def latest_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest product rating of every reviewer with at least two, predicted from
    taste factors learned on all other ratings; the factors are saved. A product
    without any other rating gets no prediction."""
    held, rest = recommend.latest_held_out(_review(spark, data_dir))
    if not rest.head(1):
        return held.withColumn("prediction", F.lit(None).cast("double"))
    ensure_checkpoint_dir(spark)
    reviewer_no = recommend.numbered(rest, "reviewerID", "reviewer_no")
    product_no = recommend.numbered(rest, "asin", "product_no")
    model = recommend.fit_taste_factors(
        rest.join(reviewer_no, "reviewerID").join(product_no, "asin").select(
            "reviewer_no", "product_no", "overall"))
    folder = f"{run_folder(spark, 'models', data_dir)}/taste_factors"
    save_model(spark, model, folder)
    asked = held.join(reviewer_no, "reviewerID").join(product_no, "asin", "left").fillna(
        -1, ["product_no"])
    return model.transform(asked).select(
        "reviewerID", "asin", "overall", recommend.predicted_or_null().alias("prediction"))


def time_holding(examples: DataFrame, share: float = 0.75) -> int | None:
    """The smallest review time by which at least ``share`` of the examples were
    written; None without examples. Only counts per review time are ordered."""
    times = examples.groupBy("unixReviewTime").agg(F.count(F.lit(1)).alias("n"))
    so_far = Window.orderBy("unixReviewTime").rowsBetween(Window.unboundedPreceding, 0)
    total = times.agg(F.sum("n").alias("total"))
    return times.withColumn("so_far", F.sum("n").over(so_far)).crossJoin(F.broadcast(total)).where(
        F.col("so_far") >= F.col("total") * share).agg(F.min("unixReviewTime")).first()[0]


def rating_examples(product: DataFrame, review: DataFrame) -> DataFrame:
    """Rating histories with the catalogue features of their product (of its greatest
    row, if it has several; missing if it has none)."""
    features = catalogue_features_of(product)
    key, *others = features.columns
    per_product = features.groupBy(key).agg(F.max(F.struct(*others)).alias("f")).select(key, "f.*")
    return recommend.rating_history(review).join(per_product, key, "left")


def _with_vectors(examples: DataFrame, fit: DataFrame) -> DataFrame:
    """``examples`` with their features as one vector. Categories are expressed by the
    mean rating they have in ``fit``."""
    for name in ("category", "bestSalesCategory"):
        means = fit.groupBy(name).agg(F.avg("overall").alias(f"{name}Mean"))
        examples = examples.join(means, name, "left")
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0))
               for c in (*NUMBERS, "categoryMean", "bestSalesCategoryMean")]
    title_words = F.coalesce(word_count("unknownImputedTitle").cast("double"), F.lit(-1.0))
    return regression.as_vectors(examples.withColumn("features", F.array(*numbers, title_words)))


def rating_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression tree on the earlier three quarters of the rated reviews and
    score it on the later ones.

    The tree's depth and the size of its leaves are those that do best on the latest
    quarter of the fitting examples; test examples have no say in them. The examples, the tree, its test predictions and the
    report, which is returned, are saved.
    """
    examples = saved_table(spark, data_dir, "rating_examples", rating_examples(
        read_table(spark, data_dir, "product"), _review(spark, data_dir)))
    cut = time_holding(examples)
    if cut is None:
        empty = spark.sql("SELECT CAST(NULL AS BIGINT) AS cut_time, 0L AS n_fit, 0L AS n_test, "
                          "CAST(NULL AS DOUBLE) AS baseline_rmse, CAST(NULL AS DOUBLE) AS test_rmse")
        return saved_report(spark, data_dir, "rating_model", empty)
    ensure_checkpoint_dir(spark)
    fit = examples.where(F.col("unixReviewTime") <= cut)
    test = examples.where(F.col("unixReviewTime") > cut)
    inner_cut = time_holding(fit)
    early = fit.where(F.col("unixReviewTime") <= inner_cut)
    late = fit.where(F.col("unixReviewTime") > inner_cut)
    learn, valid = (checkpointed(_with_vectors(part, early)) for part in (early, late))
    tried = {(depth, leaf): error for leaf in LEAF_EXAMPLES
             for depth, error in regression.search_depth(learn, valid, DEPTHS, min_rows=leaf)}
    depth, leaf = regression.choose_depth(list(tried.items()))
    model = regression.fit_tree(_with_vectors(fit, fit), depth, min_rows=leaf)
    save_model(spark, model, f"{run_folder(spark, 'models', data_dir)}/rating_tree")
    predictions = saved_table(spark, data_dir, "rating_predictions", model.transform(
        _with_vectors(test, fit)).select("reviewerID", "asin", "unixReviewTime", "overall", "prediction"))
    fitted = fit.agg(F.count(F.lit(1)).alias("n_fit"), F.avg("overall").alias("baseline"))
    report = predictions.crossJoin(F.broadcast(fitted.select("baseline"))).agg(
        F.count(F.lit(1)).alias("n_test"), regression.rmse(prediction="baseline").alias("baseline_rmse"),
        regression.rmse().alias("test_rmse"))
    return saved_report(spark, data_dir, "rating_model", fitted.crossJoin(F.broadcast(report)).select(
        F.lit(cut).cast("long").alias("cut_time"), "n_fit", "n_test", "baseline_rmse", "test_rmse"))


# ---- SQL (DuckDB) stating the same results, used by the tests ----

RATING_HISTORY_FEATURES_SQL = """
SELECT reviewerID, asin, unixReviewTime, overall,
  count(*) OVER p AS productCount, avg(overall) OVER p AS productMean,
  count(*) OVER r AS reviewerCount, avg(overall) OVER r AS reviewerMean
FROM review WHERE overall IS NOT NULL
WINDOW p AS (PARTITION BY asin ORDER BY unixReviewTime
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
  r AS (PARTITION BY reviewerID ORDER BY unixReviewTime
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

CO_REVIEWED_PRODUCTS_SQL = """
WITH p AS (SELECT DISTINCT reviewerID, asin FROM review),
n AS (SELECT asin, count(*) AS n FROM p GROUP BY asin),
s AS (SELECT a.asin, b.asin AS similar_asin, count(*) AS n_shared
      FROM p a JOIN p b ON a.reviewerID = b.reviewerID AND a.asin <> b.asin GROUP BY ALL),
j AS (SELECT s.*, n_shared / (x.n + y.n - n_shared) AS similarity
      FROM s JOIN n x ON x.asin = s.asin JOIN n y ON y.asin = s.similar_asin)
SELECT asin, CAST(row_number() OVER w AS INTEGER) AS rank, similar_asin, n_shared, similarity
FROM j WINDOW w AS (PARTITION BY asin ORDER BY similarity DESC, n_shared DESC, similar_asin)
QUALIFY rank <= 10
"""

REVIEWER_RECOMMENDATIONS_SQL = f"""
WITH c AS ({CO_REVIEWED_PRODUCTS_SQL}), o AS (SELECT DISTINCT reviewerID, asin FROM review),
s AS (SELECT reviewerID, similar_asin AS asin, round(sum(similarity), 9) AS score FROM o JOIN c USING (asin) GROUP BY ALL)
SELECT reviewerID, CAST(row_number() OVER w AS INTEGER) AS rank, asin, score FROM s ANTI JOIN o USING (reviewerID, asin)
WINDOW w AS (PARTITION BY reviewerID ORDER BY score DESC, asin) QUALIFY rank <= 10
"""
