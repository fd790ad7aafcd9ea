"""Jobs with saved state: keyed merge, validation tables, resumable report
runs and the review streams (restart without double counting, new files
picked up incrementally)."""

from __future__ import annotations

import os
import shutil
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from shelfwise.operators.dedup import comparable_row
from shelfwise.plans import catalog, models, reports, reviews
from shelfwise.session import run_folder, session_settings
from shelfwise.sources.sinks import committed_versions, write_version
from shelfwise.streaming import reviews as streams
from tests.handmade import PRODUCT_SQL, REVIEW_SQL, write_tables
from tests.oracle import assert_matches, duck_rows


def test_merge_keeps_whole_rows_and_is_idempotent(spark, odd):
    first = catalog.catalog_dedup_merge(spark, odd)
    second = catalog.catalog_dedup_merge(spark, odd)
    _, distinct = duck_rows(odd, "SELECT count(DISTINCT asin) FROM product")
    assert first.count() == distinct[0][0] == first.select("asin").distinct().count()
    a = first.select(comparable_row(first).alias("r"))
    b = second.select(comparable_row(second).alias("r"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    source = spark.read.parquet(f"{odd}/product.parquet")
    src_rows = source.select(comparable_row(source).alias("r"))
    out_rows = first.select(comparable_row(first).alias("r"))
    assert out_rows.join(src_rows, "r", "left_anti").count() == 0


def test_merge_replaces_stored_keys(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = spark.sql(PRODUCT_SQL)
    table = f"{folder}/table"
    catalog.merge_products(spark, table, base)
    update = spark.sql(PRODUCT_SQL).where("asin = 'A'").selectExpr(
        "asin", "'New title' AS title", *[c for c in base.columns if c not in ("asin", "title")])
    merged = catalog.merge_products(spark, table, update.select(*base.columns))
    rows = {r["asin"]: r["title"] for r in merged.collect()}
    assert rows["A"] == "New title" and rows["B"] == "" and len(rows) == 5
    assert committed_versions(spark, table) == [1, 2]


def test_merge_follows_a_changed_number_of_buckets(spark, sf0001):
    base = spark.read.parquet(f"{sf0001}/product.parquet")
    keys = base.select("asin").distinct().count()
    table = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/table"
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1",
                                  "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        for buckets in (4, 8, 2):
            merged = catalog.merge_products(spark, table, base, buckets)
            assert merged.count() == keys == merged.select("asin").distinct().count()
            # A new session knows none of the table names of this one.
            for t in spark.catalog.listTables():
                if t.name.startswith("shelfwise_"):
                    spark.sql(f"DROP TABLE {t.name}")


def test_merge_into_an_empty_table(spark):
    base = spark.sql(PRODUCT_SQL)
    table = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/table"
    assert catalog.merge_products(spark, table, base.limit(0)).count() == 0
    assert catalog.merge_products(spark, table, base).count() == 5


def test_rerun_of_the_yearly_store_replaces_it(spark, sf0001):
    first = reviews.review_partitioned_store(spark, sf0001)
    second = reviews.review_partitioned_store(spark, sf0001)
    stored = spark.read.parquet(f"{run_folder(spark, 'store', sf0001)}/review_by_year")
    n = pq.read_metadata(f"{sf0001}/review.parquet").num_rows
    assert stored.count() == n == first.agg({"n_rows": "sum"}).first()[0]
    assert first.exceptAll(second).count() == 0


def test_retention_keeps_readable_versions_and_removes_failed_ones(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.range(5)
    # Saved by another process: no retention rule touches it.
    rows.write.parquet(f"{folder}/version=1")
    for _ in range(3):
        write_version(spark, rows, folder, keep=2)
    assert committed_versions(spark, folder) == [1, 3, 4]
    with pytest.raises(Exception, match="made up failure"):
        write_version(spark, rows.selectExpr("raise_error('made up failure') AS id"), folder, keep=2)
    assert sorted(n for n in os.listdir(folder) if n.startswith("version")) == [
        "version=1", "version=3", "version=4"]


def test_validation_quarantines_made_up_bad_rows(spark):
    # Made-up rows: a lower-case key, a short key, a negative price, a bad vote pair.
    product = PRODUCT_SQL.replace("('A', 'Red", "('b00000000x', 'Red").replace(
        "CAST(20 AS DOUBLE)", "CAST(-1 AS DOUBLE)")
    data_dir = write_tables(spark, {"product": product, "review": REVIEW_SQL})
    bad_products = {(r["asin"], r["reason"]) for r in catalog.product_validation(spark, data_dir).collect()}
    assert ("b00000000x", "bad_key") in bad_products and ("A", "bad_key") not in bad_products
    assert ("B", "bad_key") in bad_products
    bad_reviews = {(r["reviewerID"], r["reason"]) for r in reviews.review_validation(spark, data_dir).collect()}
    assert bad_reviews == {("R4", "bad_helpful"), ("R6", "bad_rating")}


def test_feature_validation_stops_training(spark):
    train = spark.createDataFrame(
        [(1, [1.0, 2.0], 3.0), (2, [1.0, float("nan")], 3.0), (3, [1.0], 2.0),
         (4, [1.0, 2.0], float("inf")), (5, [1.0, 2.0], 1.0)],
        "row_id bigint, features array<double>, overall double")
    test = spark.createDataFrame([(5, [1.0, 2.0], 1.0), (6, [1.0, None], 2.0)],
                                 "row_id bigint, features array<double>, overall double")
    from shelfwise.operators.validation import feature_table_failures
    got = {(r["source"], r["row_id"], r["reason"]) for r in feature_table_failures(train, test).collect()}
    assert got == {("train", 2, "bad_vector"), ("train", 3, "bad_vector"), ("train", 4, "bad_label"),
                   ("train", 5, "repeated_id"), ("test", 5, "repeated_id"), ("test", 6, "bad_vector")}
    with pytest.raises(ValueError, match="training stopped"):
        models.checked_training_rows(train, test)


def test_late_reviews_match_brute_force(spark, sf001):
    got = {r["source_row"] for r in reviews.late_review_detection(spark, sf001).collect()}
    t = pq.read_table(f"{sf001}/review.parquet", columns=["unixReviewTime"]).to_pandas()
    day = t["unixReviewTime"] // 86400
    median = day.shift(1).rolling(21, min_periods=1).median()
    expected = set(t.index[(median - day) >= 30])
    assert got == expected and 0 < len(got) < 0.05 * len(t)


def _stream_dir(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{folder}/review.parquet")
    table = pd.read_parquet(f"{sf001}/review.parquet")
    half = len(table) // 2
    table.iloc[:half].to_parquet(f"{folder}/review.parquet/part-0.parquet", index=False)
    return folder, table, half


def test_streams_are_incremental_and_restartable(spark, sf001):
    folder, table, half = _stream_dir(spark, sf001)
    first = streams.rating_stats_stream(spark, folder)
    assert first.agg({"numReviews": "sum"}).first()[0] == half
    table.iloc[half:].to_parquet(f"{folder}/review.parquet/part-1.parquet", index=False)
    second = streams.rating_stats_stream(spark, folder)
    again = streams.rating_stats_stream(spark, folder)
    assert second.agg({"numReviews": "sum"}).first()[0] == len(table)
    assert second.exceptAll(again).count() == 0
    dedup = streams.review_dedup_stream(spark, folder)
    assert dedup.count() == len(table.astype(str).drop_duplicates())
    assert streams.review_dedup_stream(spark, folder).count() == dedup.count()
    assert streams.daily_review_stream(spark, folder).agg({"n_reviews": "sum"}).first()[0] == len(table)


def test_streams_take_files_with_old_modification_times(spark, sf001):
    folder, table, half = _stream_dir(spark, sf001)
    jobs = {streams.rating_stats_stream: "numReviews", streams.daily_review_stream: "n_reviews"}
    for job in jobs:
        job(spark, folder)
    late = f"{folder}/review.parquet/part-1.parquet"
    table.iloc[half:].to_parquet(late, index=False)
    month_ago = os.path.getmtime(late) - 30 * 86400
    os.utime(late, (month_ago, month_ago))
    for job, count in jobs.items():
        assert job(spark, folder).agg({count: "sum"}).first()[0] == len(table)


def test_stream_results_match_sql_after_two_batches(spark, sf001):
    folder, table, half = _stream_dir(spark, sf001)
    streams.rating_stats_stream(spark, folder)
    shutil.copyfile(f"{sf001}/review.parquet", f"{folder}/review.parquet/part-9.parquet")
    # The second file repeats the whole table, so the SQL runs over both files.
    duck_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    both = pd.concat([table.iloc[:half], table])
    both.to_parquet(f"{duck_dir}/review.parquet", index=False)
    for name in ("product", "product_processed", "ml_features_train", "ml_features_test", "embeddings"):
        shutil.copyfile(f"{sf001}/{name}.parquet", f"{duck_dir}/{name}.parquet")
    assert_matches(streams.rating_stats_stream(spark, folder), duck_dir, streams.RATING_STATS_STREAM_SQL)


def test_cache_group_caches_only_the_active_phase(spark, sf001):
    from shelfwise.sources.caching import cache_group
    tables = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("product", "review")}
    tables["review"].persist()
    cache_group(tables, {"product"})
    assert tables["product"].is_cached and not tables["review"].is_cached
    assert tables["product"].count() == spark.read.parquet(f"{sf001}/product.parquet").count()
    tables["product"].unpersist()


def test_json_report_round_trip(spark, sf001):
    from shelfwise.plans import blocks
    saved = blocks.write_report(spark, sf001).first().asDict()
    direct = reports.rating_report(spark, sf001).first().asDict()
    assert saved.keys() == direct.keys()
    for k, v in direct.items():
        assert saved[k] == pytest.approx(v)


def test_fold_copies_keeps_one_row_per_digest():
    import pyarrow as pa
    # Made-up digests: 'a' repeats within and across batches.
    b1 = pa.RecordBatch.from_pydict({"_digest": ["a", "b", "a", "a"], "v": [1, 2, 3, 4]})
    b2 = pa.RecordBatch.from_pydict({"_digest": ["a", "c", "c"], "v": [5, 6, 7]})
    out = pa.Table.from_batches(list(streams.copy_folder()(iter([b1, b2]))))
    assert sorted(out.column("_digest").to_pylist()) == ["a", "b", "c"]
    assert dict(zip(out.column("_digest").to_pylist(), out.column("v").to_pylist())) == {
        "a": 1, "b": 2, "c": 6}


def test_dedup_stream_with_a_heavily_copied_review(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{folder}/review.parquet")
    table = pd.read_parquet(f"{sf001}/review.parquet")
    copies = pd.concat([table.iloc[[0]]] * 3000 + [table], ignore_index=True)
    copies.to_parquet(f"{folder}/review.parquet/part-0.parquet", index=False)
    out = streams.review_dedup_stream(spark, folder)
    assert out.count() == len(table.astype(str).drop_duplicates())


def test_upsert_log_compaction(spark, sf001):
    folder, table, half = _stream_dir(spark, sf001)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    updates = streams.rating_stats_updates(streams.review_stream(spark, f"{folder}/review.parquet"))
    streams.run_upserting_aggregate(updates, out, "compaction_check")
    schema = "asin string, numReviews bigint, countRating bigint, ratingSum double"
    before = streams.current_table(spark, out, "asin", schema)
    streams.compact(spark, out, "asin", schema, every=1)
    assert committed_versions(spark, f"{out}/snapshot") == [0]
    table.iloc[half:].to_parquet(f"{folder}/review.parquet/part-1.parquet", index=False)
    streams.run_upserting_aggregate(
        streams.rating_stats_updates(streams.review_stream(spark, f"{folder}/review.parquet")),
        out, "compaction_check")
    after = streams.current_table(spark, out, "asin", schema)
    assert before.agg({"numReviews": "sum"}).first()[0] == half
    assert after.agg({"numReviews": "sum"}).first()[0] == len(table)


def test_majority_width_ignores_missing_vectors(spark):
    from shelfwise.operators.validation import feature_table_failures
    train = spark.createDataFrame(
        [(1, None, 3.0), (2, None, 3.0), (3, None, 3.0), (4, [1.0, 2.0], 2.0), (5, [1.0], 1.0),
         (6, [3.0, 4.0], 1.0)], "row_id bigint, features array<double>, overall double")
    test = spark.createDataFrame([], "row_id bigint, features array<double>, overall double")
    got = {(r["row_id"], r["reason"]) for r in feature_table_failures(train, test).collect()}
    assert got == {(1, "bad_vector"), (2, "bad_vector"), (3, "bad_vector"), (5, "bad_vector")}


def test_late_reviews_do_not_depend_on_block_size(spark, sf001):
    from shelfwise.operators.reviews import late_reviews
    review = spark.read.parquet(f"{sf001}/review.parquet")
    small = {r["source_row"] for r in late_reviews(review, block_bits=5).collect()}
    large = {r["source_row"] for r in late_reviews(review, block_bits=20).collect()}
    assert small == large and small


def test_rank_positions_do_not_depend_on_bucket_width(spark, sf001):
    from pyspark.sql import functions as F
    from shelfwise.operators.ordering import rank_within_group
    p = spark.read.parquet(f"{sf001}/product.parquet")
    rows = p.select("asin", F.get(F.map_entries("salesRank"), 0)["key"].alias("c"),
                    F.get(F.map_entries("salesRank"), 0)["value"].alias("r")).where(
        "c IS NOT NULL AND r IS NOT NULL")
    a = {(x["asin"], x["rank_pos"], x["n_in_group"]) for x in rank_within_group(rows, "c", "r", 1).collect()}
    b = {(x["asin"], x["rank_pos"], x["n_in_group"]) for x in rank_within_group(rows, "c", "r", 24).collect()}
    assert a == b and len(a) > 0


def test_late_reviews_continue_across_files(spark, sf001):
    from shelfwise.operators.reviews import late_reviews
    folder, table, half = _stream_dir(spark, sf001)
    import time as _time
    _time.sleep(1.1)
    table.iloc[half:].to_parquet(f"{folder}/review.parquet/part-1.parquet", index=False)
    split = spark.read.parquet(f"{folder}/review.parquet")
    got = late_reviews(split).collect()
    offsets = {r["source_file"] for r in got}
    assert len(offsets) == 2
    whole = {r["source_row"] for r in late_reviews(spark.read.parquet(f"{sf001}/review.parquet")).collect()}
    as_whole = {r["source_row"] + (half if r["source_file"].endswith("part-1.parquet") else 0)
                for r in got}
    assert as_whole == whole


def test_late_reviews_do_not_depend_on_file_sizes(spark, sf0001):
    from shelfwise.operators.reviews import late_reviews
    source = f"{sf0001}/review.parquet"
    table = pd.read_parquet(source)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for start in range(0, len(table), 5):
        part = f"{folder}/part-{start:06}.parquet"
        table.iloc[start:start + 5].to_parquet(part, index=False)
        os.utime(part, (1_600_000_000, 1_600_000_000))
    cut = {int(r["source_file"][-14:-8]) + r["source_row"]
           for r in late_reviews(spark.read.parquet(folder)).collect()}
    whole = {r["source_row"] for r in late_reviews(spark.read.parquet(source)).collect()}
    assert cut == whole and whole


def test_dedup_stream_keeps_its_state_in_rocksdb(spark, sf0001):
    folder, _, _ = _stream_dir(spark, sf0001)
    spark_default = {"spark.sql.streaming.stateStore.providerClass":
                     "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"}
    with session_settings(spark, spark_default):
        streams.review_dedup_stream(spark, folder)
    offsets = f"{run_folder(spark, 'streams', folder)}/review_dedup/checkpoint/offsets/0"
    assert "RocksDBStateStoreProvider" in open(offsets.removeprefix("file:")).read()


def test_work_folder_is_the_configured_checkpoint_base(spark):
    from shelfwise.session import work_root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = work_root(spark)
    if configured:
        assert root.startswith(configured.rstrip("/") + "/shelfwise/")
    else:
        assert "/shelfwise/" in root


def test_tables_read_from_json_with_the_declared_schema(spark, sf001):
    from shelfwise.sources.tables import read_table
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parquet = read_table(spark, sf001, "review")
    parquet.write.json(f"{folder}/review.json")
    as_json = read_table(spark, folder, "review", fmt="json")
    assert as_json.schema == parquet.schema
    assert as_json.exceptAll(parquet).count() == 0 and parquet.exceptAll(as_json).count() == 0
