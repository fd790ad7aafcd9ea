"""Review streams: running per-product rating statistics, per-day counts and
exactly-once deduplication.

Reviews arrive as Parquet files in the review table's location. Each job is a
Structured Streaming query whose progress and state live in a checkpoint under
the session's work folder; a restart resumes from there, so no file is counted
twice and none is skipped. Runs use ``availableNow``: each call processes
everything that has arrived and stops.

Aggregates are written per micro-batch as an upsert log: the rows a batch
changed go to ``updates/epoch=<batch id>/attempt=<id>``; a replayed batch whose
epoch is already committed is skipped, and an interrupted attempt (no
``_SUCCESS``) is ignored. The current table is the newest row per key across
the committed log; every 50 logged batches it is written out as a snapshot
(``snapshot/version=<last epoch>``) and later reads start from there. Late
reviews need no watermark: state is kept per product or per day, both of which
stay bounded by the number of keys, not rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import utc_date
from shelfwise.session import ROCKSDB_STATE, run_folder, session_settings
from shelfwise.sources.sinks import (
    committed_attempt, is_directory, is_saved, latest_version, numbered_dirs)
from shelfwise.sources.tables import REVIEW, table_path


def review_stream(spark: SparkSession, source: str, files_per_batch: int = 100) -> DataFrame:
    """Reviews arriving as Parquet files at ``source``, read with the declared schema.

    A micro-batch takes at most ``files_per_batch`` new files, which bounds its
    size while keeping the per-batch overhead small for folders of many files.

    ``source`` is normally a folder that receives new files. A single file is
    also accepted: its folder is watched for files of exactly that name.

    Files count whatever their modification time, so a backfill or a copy that
    keeps old times is not skipped.
    """
    reader = (spark.readStream.schema(REVIEW).option("maxFilesPerTrigger", files_per_batch)
              .option("maxFileAge", "36500d"))
    if is_directory(spark, source):
        return reader.parquet(source)
    folder, _, name = source.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def _upsert_log_writer(path: str):
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        epoch = f"{path}/updates/epoch={epoch_id}"
        if committed_attempt(spark, epoch) is not None:
            return
        batch.write.mode("errorifexists").parquet(f"{epoch}/attempt={uuid.uuid4().hex}")
    return write_batch


def run_upserting_aggregate(updates: DataFrame, folder: str, name: str) -> None:
    """Run the streaming aggregate ``name`` in update mode until all input that
    has arrived is processed."""
    query = (updates.writeStream.outputMode("update")
             .option("checkpointLocation", f"{folder}/checkpoint")
             .foreachBatch(_upsert_log_writer(folder))
             .queryName(name)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _epoch_of(path: str) -> int:
    return int(path.rstrip("/").split("/epoch=")[1].split("/")[0])


def _snapshot(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """Newest complete snapshot: (last epoch it covers, its folder)."""
    latest = latest_version(spark, f"{folder}/snapshot")
    if latest is None:
        return -1, None
    return int(latest.rsplit("version=", 1)[1]), latest


def _current_rows(spark: SparkSession, folder: str, key: str, near: tuple[str, ...] = ()):
    covered, snap = _snapshot(spark, folder)
    later = [f for n, f in numbered_dirs(spark, f"{folder}/updates", "epoch") if n > covered]
    paths = [p for p in (committed_attempt(spark, f) for f in later) if p is not None]
    parts = []
    if snap is not None:
        parts.append(spark.read.parquet(snap))
    if paths:
        log = spark.read.option("basePath", f"{folder}/updates").parquet(*paths).drop("attempt")
        parts.append(log.withColumn("epoch", F.col("epoch").cast("long")))
    if not parts:
        return None, covered, 0
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    values = [c for c in rows.columns if c not in (key, "epoch")]
    keys = [key]
    if near:
        keys = rows.select(f"{key}.*").columns
        rows = rows.select(f"{key}.*", *values, "epoch").repartition(*near)
    latest = rows.groupBy(*keys).agg(*(F.max_by(c, "epoch").alias(c) for c in values), F.max("epoch").alias("epoch"))
    last = max([_epoch_of(p) for p in paths], default=covered)
    return latest, last, len(paths)


def current_table(spark: SparkSession, folder: str, key: str, schema: str, near: tuple[str, ...] = ()) -> DataFrame:
    """The newest logged row of every key: the latest snapshot overlaid with the
    batches logged after it.

    With ``near``, some fields of a struct ``key``, the fields of the key become columns,
    and rows that agree in ``near`` are in one partition: grouping or joining by these
    fields needs no further shuffle."""
    rows, _, _ = _current_rows(spark, folder, key, near)
    if rows is None:
        empty = spark.createDataFrame([], schema)
        return empty.select(f"{key}.*", *(c for c in empty.columns if c != key)) if near else empty
    return rows.drop("epoch")


def compact(spark: SparkSession, folder: str, key: str, schema: str, every: int = 50) -> None:
    """Write a new snapshot once ``every`` batches were logged after the last one,
    so reading the current table does not grow with the life of the stream.
    Older snapshots and log folders stay in place; readers skip them."""
    rows, last, pending = _current_rows(spark, folder, key)
    if rows is None or pending < every:
        return
    target = f"{folder}/snapshot/version={last}"
    if not is_saved(spark, target):
        rows.write.mode("errorifexists").parquet(target)


def rating_stats_updates(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("numReviews"),
        F.count("overall").alias("countRating"),
        F.sum("overall").alias("ratingSum"),
    )


def rating_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: reviews, ratings and mean rating, kept current as reviews arrive."""
    folder = f"{run_folder(spark, 'streams', data_dir)}/rating_stats"
    source = table_path(data_dir, "review")
    run_upserting_aggregate(rating_stats_updates(review_stream(spark, source)), folder,
                            "rating_stats")
    schema = "asin string, numReviews bigint, countRating bigint, ratingSum double"
    compact(spark, folder, "asin", schema)
    table = current_table(spark, folder, "asin", schema)
    return table.select("asin", "numReviews", "countRating",
                        F.try_divide("ratingSum", "countRating").alias("meanRating"))


def daily_updates(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy(utc_date("unixReviewTime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("overall").alias("n_rated"),
        F.sum("overall").alias("rating_sum"),
    )


def daily_review_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review day: reviews, ratings and mean rating; late reviews count for
    their own day."""
    folder = f"{run_folder(spark, 'streams', data_dir)}/daily_reviews"
    source = table_path(data_dir, "review")
    run_upserting_aggregate(daily_updates(review_stream(spark, source)), folder, "daily_reviews")
    schema = "day date, n_reviews bigint, n_rated bigint, rating_sum double"
    compact(spark, folder, "day", schema)
    table = current_table(spark, folder, "day", schema)
    return table.select("day", "n_reviews", "n_rated",
                        F.try_divide("rating_sum", "n_rated").alias("mean_rating"))


def top_products_stream(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Products holding at least ``support`` of all reviews received so far,
    with their review counts, kept current from the review stream (the
    per-product counts of :func:`rating_stats_stream`)."""
    stats = rating_stats_stream(spark, data_dir)
    total = stats.agg(F.sum("numReviews").alias("_total"))
    return stats.crossJoin(F.broadcast(total)).where(
        F.col("numReviews") >= F.lit(support) * F.col("_total")
    ).select("asin", F.col("numReviews").alias("est_reviews"))


def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of a row's JSON form: a compact key for "all columns equal"
    (NULL fields are left out of the JSON, so NULL equals NULL)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)


def copy_folder():
    """A function that keeps the first row of every ``_digest`` within one
    partition, for ``mapInArrow``.

    It runs on the Arrow record batches of a partition before the
    deduplication shuffle, so a review copied many times reaches that shuffle
    at most once per partition. Only the digest column is inspected; the other
    columns pass through as Arrow buffers. The digests kept so far are held for
    the partition, which bounds them by the partition's size. The function is
    built here, not imported, so Python workers receive it whole and need no
    copy of this package.
    """

    def fold(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        seen = pa.array([], pa.string())
        for batch in batches:
            table = pa.Table.from_batches([batch])
            positions = pa.array(np.arange(len(table), dtype=np.int64))
            firsts = (table.select(["_digest"]).append_column("_i", positions)
                      .group_by("_digest").aggregate([("_i", "min")]).column("_i_min"))
            kept = table.take(firsts)
            kept = kept.filter(pc.invert(pc.is_in(kept.column("_digest"), value_set=seen)))
            if len(kept):
                seen = pa.concat_arrays([seen, kept.column("_digest").combine_chunks()])
                yield from kept.to_batches()

    return fold


def review_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct review stored once, however far apart its copies arrive.

    Deduplication state holds one digest per distinct review (no watermark, so
    copies are caught at any distance), which RocksDB stores whatever the session
    has configured. Copies are first folded within each
    input partition (:func:`copy_folder`), so a review copied many times does
    not send all its copies to one task. The Parquet file sink commits each
    batch through its own log, so a restarted query never emits a row twice.
    """
    folder = f"{run_folder(spark, 'streams', data_dir)}/review_dedup"
    reviews = review_stream(spark, table_path(data_dir, "review"))
    keyed = reviews.withColumn("_digest", row_digest(reviews))
    distinct = keyed.mapInArrow(copy_folder(), keyed.schema).dropDuplicates(
        ["_digest"]).drop("_digest")
    # A query keeps the settings it was started with.
    with session_settings(spark, ROCKSDB_STATE):
        query = (distinct.writeStream.format("parquet").outputMode("append")
                 .option("path", f"{folder}/table")
                 .option("checkpointLocation", f"{folder}/checkpoint")
                 .trigger(availableNow=True)
                 .start())
    query.awaitTermination()
    return spark.read.schema(REVIEW).parquet(f"{folder}/table")


# ---- SQL (DuckDB) stating the same results, used by the tests ----

RATING_STATS_STREAM_SQL = """
SELECT asin, count(*) AS numReviews, count(overall) AS countRating, avg(overall) AS meanRating
FROM review GROUP BY asin
"""

DAILY_REVIEW_STREAM_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS day,
  count(*) AS n_reviews, count(overall) AS n_rated, avg(overall) AS mean_rating
FROM review GROUP BY 1
"""

REVIEW_DEDUP_STREAM_SQL = """
SELECT DISTINCT * FROM review
"""

TOP_PRODUCTS_STREAM_SQL = """
SELECT asin, count(*) AS est_reviews FROM review GROUP BY asin
HAVING count(*) >= 0.01 * (SELECT count(*) FROM review)
"""
