"""Regression trees: keyed split, fitting, scoring and depth search.

Feature lists are turned into ML vectors with the built-in ``array_to_vector``.
Fitting runs Spark jobs (MLlib bins the features, then grows the tree level by
level from per-partition histograms); scoring and RMSE are lazy expressions.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIT_THRESHOLD_SHARE = 0.75


def split_hash(key: Column | str, seed: int = 42) -> Column:
    """First 8 hex digits of MD5('<seed>:<key>') as an unsigned 32-bit number."""
    c = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def keyed_split(df: DataFrame, key: str = "row_id", fit_share: float = FIT_THRESHOLD_SHARE,
                seed: int = 42) -> DataFrame:
    """Add ``is_fit``: a repeatable split by key, independent of row order and
    partitioning."""
    threshold = fit_share * 4294967296.0
    return df.withColumn("is_fit", split_hash(key, seed) < F.lit(threshold))


def split_rows(df: DataFrame, weights=(0.75, 0.25), seed: int = 42,
               key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into fitting and validation parts.

    With ``key`` the split is the repeatable hash threshold of
    :func:`keyed_split` (only two parts, first share ``weights[0]``). Without a
    key it is Spark's seeded ``randomSplit``, which depends on the partition
    layout of ``df``.
    """
    if key is not None:
        tagged = keyed_split(df, key, weights[0] / sum(weights), seed)
        return (tagged.where(F.col("is_fit")).drop("is_fit"),
                tagged.where(~F.col("is_fit")).drop("is_fit"))
    first, second = df.randomSplit(list(weights), seed)
    return first, second


def as_vectors(df: DataFrame, features: str = "features") -> DataFrame:
    return df.withColumn("features_vec", array_to_vector(features))


def tree_estimator(depth: int = 5, seed: int = 42, label: str = "overall",
                   min_rows: int = 1) -> DecisionTreeRegressor:
    """Variance-impurity regression tree with 32 bins, no minimum gain and at least
    ``min_rows`` training rows in every leaf.

    Node ids are cached with the binned rows (``cacheNodeIds``) so deep trees
    do not re-walk every tree level per pass; that cache is checkpointed every
    10 levels into the session's checkpoint folder, which cuts its lineage.
    """
    return DecisionTreeRegressor(
        featuresCol="features_vec", labelCol=label, predictionCol="prediction",
        maxDepth=depth, maxBins=32, minInstancesPerNode=min_rows, minInfoGain=0.0,
        impurity="variance", seed=seed, cacheNodeIds=True, checkpointInterval=10)


def fit_tree(train: DataFrame, depth: int = 5, seed: int = 42,
             label: str = "overall", min_rows: int = 1) -> DecisionTreeRegressionModel:
    """Fit one tree on all rows of ``train`` (which carries ``features_vec``)."""
    return tree_estimator(depth, seed, label, min_rows).fit(train)


def rmse(label: str = "overall", prediction: str = "prediction") -> Column:
    """Root mean squared error as an aggregate expression."""
    return F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2)))


def search_depth(fit_rows: DataFrame, valid_rows: DataFrame, depths=(5, 7, 9, 12),
                 seed: int = 42, label: str = "overall",
                 parallelism: int | None = None, min_rows: int = 1) -> list[tuple[int, float]]:
    """Validation RMSE for each depth.

    The candidate trees are independent, so up to ``parallelism`` of them (all
    by default) are fitted and scored as concurrent Spark jobs from a thread
    pool over ``fitMultiple``'s iterator; results do not depend on the order
    in which they finish.
    """
    est = tree_estimator(depths[0], seed, label, min_rows)
    maps = [{est.maxDepth: d} for d in depths]
    fits = est.fitMultiple(fit_rows, maps)

    def fit_and_score(_):
        index, model = next(fits)
        value = model.transform(valid_rows).agg(rmse(label).alias("r")).first()["r"]
        return index, float(value) if value is not None else float("nan")

    workers = parallelism or len(depths)
    with ThreadPoolExecutor(max_workers=workers) as pool:
        scores = dict(pool.map(fit_and_score, range(len(depths))))
    return [(d, scores[i]) for i, d in enumerate(depths)]


def search_depth_random_split(train: DataFrame, depths=(5, 7, 9, 12), seed: int = 42,
                              label: str = "overall",
                              fit_share: float = FIT_THRESHOLD_SHARE) -> list[tuple[int, float]]:
    """Validation RMSE per depth from MLlib's ``TrainValidationSplit``, for
    training tables without a key (its own seeded random split; candidates
    fitted concurrently)."""
    est = tree_estimator(depths[0], seed, label)
    grid = ParamGridBuilder().addGrid(est.maxDepth, list(depths)).build()
    evaluator = RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse")
    tvs = TrainValidationSplit(estimator=est, estimatorParamMaps=grid, evaluator=evaluator,
                               trainRatio=fit_share, seed=seed, parallelism=len(depths))
    model = tvs.fit(train)
    scores = {m[est.maxDepth]: v for m, v in zip(grid, model.validationMetrics)}
    return [(d, float(scores[d])) for d in depths]


def choose_depth(scores: list[tuple[int, float]]) -> int:
    """Lowest validation RMSE; the earliest depth wins ties."""
    best_depth, best = scores[0]
    for depth, value in scores[1:]:
        if value < best:
            best_depth, best = depth, value
    return best_depth
