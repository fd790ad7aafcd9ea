"""Rating models on the ready-made feature tables: keyed split, baseline,
feature summary, validation, one depth-5 tree and the depth search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from shelfwise.operators import regression, validation
from shelfwise.plans._io import saved_report
from shelfwise.session import run_folder
from shelfwise.sources.sinks import save_model, write_version
from shelfwise.sources.tables import read_table

DEPTHS = (5, 7, 9, 12)


def _train(spark, data_dir):
    return read_table(spark, data_dir, "ml_features_train")


def _test(spark, data_dir):
    return read_table(spark, data_dir, "ml_features_test")


def keyed_train_valid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row's side of the repeatable 75/25 fit/validation split."""
    return regression.keyed_split(_train(spark, data_dir)).select("row_id", "is_fit")


def baseline_mean_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of always predicting the mean training rating."""
    mu = _train(spark, data_dir).agg(F.avg("overall").alias("train_mean"))
    # A global aggregate gives its row for an empty test table too.
    scored = _test(spark, data_dir).crossJoin(F.broadcast(mu)).agg(
        F.sqrt(F.avg(F.pow(F.col("overall") - F.col("train_mean"), 2))).alias("test_rmse"),
        F.count(F.lit(1)).alias("n_test"))
    return mu.crossJoin(F.broadcast(scored))


def features_mean_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise mean, minimum and maximum of the training feature vectors.
    Vectors of differing lengths raise an error instead of being padded."""
    train = _train(spark, data_dir)
    sizes = train.agg(F.min(F.size("features")).alias("_lo"), F.max(F.size("features")).alias("_hi"))
    stats = train.select(F.posexplode("features").alias("pos", "v")).groupBy("pos").agg(
        F.avg("v").alias("mean"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.count(F.lit(1)).alias("n"))
    checked = stats.crossJoin(F.broadcast(sizes))
    pos = F.when(F.col("_lo") != F.col("_hi"),
                 F.raise_error(F.lit("feature vectors of differing lengths"))).otherwise(F.col("pos"))
    return checked.select(pos.cast("int").alias("pos"), "mean", "min", "max", "n")


def feature_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed examples of both feature tables with the first failing rule;
    written to a quarantine table, which is returned."""
    failures = validation.feature_table_failures(_train(spark, data_dir), _test(spark, data_dir))
    path = f"{run_folder(spark, 'validation', data_dir)}/feature_quarantine"
    return spark.read.parquet(write_version(spark, failures, path))


def checked_training_rows(train: DataFrame, test: DataFrame) -> DataFrame:
    """Training rows as vectors, after checking that no training row fails
    validation (raises otherwise)."""
    bad = validation.feature_table_failures(train, test).where(F.col("source") == "train")
    first = bad.limit(1).collect()
    if first:
        raise ValueError(f"training table has malformed rows, e.g. row_id {first[0]['row_id']} "
                         f"({first[0]['reason']}); training stopped")
    return regression.as_vectors(train)


def _tree_on_all(spark: SparkSession, data_dir: str, depth: int = 5):
    train = checked_training_rows(_train(spark, data_dir), _test(spark, data_dir))
    train = train.select("row_id", "features_vec", "overall").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = regression.fit_tree(train, depth)
    finally:
        train.unpersist()
    return model


def tree_regression_report_of(spark: SparkSession, data_dir: str, depth: int = 5) -> DataFrame:
    model = _tree_on_all(spark, data_dir, depth)
    save_model(spark, model, f"{run_folder(spark, 'models', data_dir)}/tree_depth_{depth}")
    scored = model.transform(regression.as_vectors(_test(spark, data_dir)))
    return scored.agg(regression.rmse().alias("test_rmse"))


def tree_regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of a depth-5 regression tree fitted on all training rows;
    the tree is saved and the report saved as ``task_7``."""
    return saved_report(spark, data_dir, "task_7", tree_regression_report_of(spark, data_dir))


def tree_test_predictions(spark: SparkSession, data_dir: str, depth: int = 5) -> DataFrame:
    """Per test row, the depth-5 tree's prediction next to the true rating."""
    model = _tree_on_all(spark, data_dir, depth)
    scored = model.transform(regression.as_vectors(_test(spark, data_dir)))
    return scored.select("row_id", "overall", "prediction")


def tree_tuning_report_of(spark: SparkSession, data_dir: str, depths=DEPTHS) -> DataFrame:
    train = checked_training_rows(_train(spark, data_dir), _test(spark, data_dir))
    split = regression.keyed_split(train).select("features_vec", "overall", "is_fit").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        fit_rows = split.where(F.col("is_fit"))
        valid_rows = split.where(~F.col("is_fit"))
        scores = regression.search_depth(fit_rows, valid_rows, depths)
        best = regression.choose_depth(scores)
        model = regression.fit_tree(split, best)
    finally:
        split.unpersist()
    save_model(spark, model, f"{run_folder(spark, 'models', data_dir)}/tree_tuned")
    scored = model.transform(regression.as_vectors(_test(spark, data_dir)))
    test_rmse = scored.agg(regression.rmse().alias("test_rmse"))
    rows = spark.createDataFrame(
        [(d, float(v), d == best) for d, v in scores], "depth int, valid_rmse double, chosen boolean")
    return rows.crossJoin(F.broadcast(test_rmse)).select(
        "depth", "valid_rmse", "chosen",
        F.when(F.col("chosen"), F.col("test_rmse")).alias("test_rmse"))


def tuning_record(per_depth: DataFrame, depths=DEPTHS) -> DataFrame:
    """The per-depth tuning rows as one record: ``test_rmse``, ``chosen_depth``
    and ``valid_rmse_depth_<d>`` for every depth."""
    return per_depth.agg(
        F.max("test_rmse").alias("test_rmse"),
        F.max(F.when(F.col("chosen"), F.col("depth"))).alias("chosen_depth"),
        *[F.max(F.when(F.col("depth") == d, F.col("valid_rmse"))).alias(f"valid_rmse_depth_{d}")
          for d in depths])


def tuning_rows(record: DataFrame, depths=DEPTHS) -> DataFrame:
    """Inverse of :func:`tuning_record`: one row per depth."""
    per = F.array(*[F.struct(F.lit(d).alias("depth"),
                             F.col(f"valid_rmse_depth_{d}").alias("valid_rmse")) for d in depths])
    rows = record.select("test_rmse", "chosen_depth", F.explode(per).alias("r"))
    chosen = F.col("r.depth") == F.col("chosen_depth")
    return rows.select(F.col("r.depth").cast("int").alias("depth"), F.col("r.valid_rmse"),
                       chosen.alias("chosen"), F.when(chosen, F.col("test_rmse")).alias("test_rmse"))


def tree_tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE per depth, the chosen depth and its test RMSE after
    refitting on all training rows. The report is saved as one record under
    ``task_8`` and returned as one row per depth."""
    record = saved_report(spark, data_dir, "task_8",
                          tuning_record(tree_tuning_report_of(spark, data_dir)))
    return tuning_rows(record)


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature position: Pearson correlation of the training feature with
    the rating label, and the number of training rows; a first screen of which
    features carry signal before trees are fitted."""
    train = _train(spark, data_dir).select(
        "overall", F.posexplode("features").alias("pos", "v"))
    return train.groupBy(F.col("pos").cast("int").alias("pos")).agg(
        F.corr("v", "overall").alias("correlation"), F.count(F.lit(1)).alias("n"))


def tree_feature_importance(spark: SparkSession, data_dir: str, depth: int = 5) -> DataFrame:
    """Per feature position: its importance in the depth-5 tree (share of the
    total variance reduction of its splits; the shares sum to 1)."""
    model = _tree_on_all(spark, data_dir, depth)
    importance = model.featureImportances.toArray().tolist()
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(importance)],
                                 "pos int, importance double")


# ---- SQL (DuckDB) stating the same results, used by the tests ----

KEYED_TRAIN_VALID_SPLIT_SQL = """
SELECT row_id,
  CAST(('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT)
    < 0.75 * 4294967296 AS is_fit
FROM ml_features_train
"""

BASELINE_MEAN_RMSE_SQL = """
WITH m AS (SELECT avg(overall) AS mu FROM ml_features_train)
SELECT m.mu AS train_mean, sqrt(avg((t.overall - m.mu) * (t.overall - m.mu))) AS test_rmse,
  count(*) AS n_test
FROM ml_features_test t CROSS JOIN m GROUP BY m.mu
"""

FEATURES_MEAN_VECTOR_SQL = """
SELECT CAST(pos - 1 AS INTEGER) AS pos, avg(v) AS mean, min(v) AS min, max(v) AS max,
  count(*) AS n
FROM (SELECT unnest(features) AS v, generate_subscripts(features, 1) AS pos
      FROM ml_features_train) t
GROUP BY pos
"""

FEATURE_TABLE_VALIDATION_SQL = """
WITH both_tables AS (
  SELECT 'train' AS source, * FROM ml_features_train
  UNION ALL SELECT 'test' AS source, * FROM ml_features_test),
w AS (SELECT len(features) AS w FROM ml_features_train WHERE features IS NOT NULL
      GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
ids AS (SELECT row_id, count(*) AS c FROM both_tables GROUP BY row_id),
tagged AS (
  SELECT b.source, b.row_id, CASE
    WHEN b.overall IS NULL OR isnan(b.overall) OR isinf(b.overall) THEN 'bad_label'
    WHEN b.features IS NULL OR len(b.features) <> w.w
         OR list_bool_or(list_transform(b.features, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
      THEN 'bad_vector'
    WHEN ids.c > 1 THEN 'repeated_id'
  END AS reason
  FROM both_tables b CROSS JOIN w LEFT JOIN ids ON b.row_id = ids.row_id)
SELECT source, row_id, reason FROM tagged WHERE reason IS NOT NULL
"""

FEATURE_LABEL_CORRELATION_SQL = """
SELECT CAST(pos - 1 AS INTEGER) AS pos, corr(v, overall) AS correlation, count(*) AS n
FROM (SELECT overall, unnest(features) AS v, generate_subscripts(features, 1) AS pos
      FROM ml_features_train) t
GROUP BY pos
"""
