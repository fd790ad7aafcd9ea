"""Physical plan shape: built-in expressions only, filters and column pruning
pushed into the Parquet scan, and per-partition top-k before the shuffle."""

from __future__ import annotations

import pytest

from shelfwise.operators import ratings, relations, reviews as review_ops
from shelfwise.plans import catalog, categories, related, reports, text
from shelfwise.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _lazy_jobs(spark, data_dir):
    p = read_table(spark, data_dir, "product")
    r = read_table(spark, data_dir, "review")
    return {
        "rating_report": reports.rating_report_of(p, r),
        "category_rank_report": reports.category_rank_report_of(p),
        "related_price_report": reports.related_price_report_of(p),
        "imputation_report": reports.imputation_report_of(p),
        "product_feature_table": reports.product_feature_table_of(p, r),
        "bundle": relations.bundle_price(p),
        "mutual": related.mutual_also_viewed_pairs(spark, data_dir),
        "percentile": categories.sales_rank_percentile(spark, data_dir),
        "top_words": text.category_title_top_words(spark, data_dir),
        "late": review_ops.late_reviews(r),
        "helpful": review_ops.top_helpful(r),
    }


def test_no_python_in_any_plan(spark, sf001):
    for name, df in _lazy_jobs(spark, sf001).items():
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_lookup_filter_reaches_scan(spark, sf001):
    plan = _plan(catalog.product_lookup(spark, sf001, key="B000KF36W0"))
    assert "PushedFilters: [IsNotNull(asin), EqualTo(asin,B000KF36W0)]" in plan


def test_rating_features_reads_only_needed_columns(spark, sf001):
    p = read_table(spark, sf001, "product")
    r = read_table(spark, sf001, "review")
    plan = _plan(ratings.rating_features(p, r))
    assert "ReadSchema: struct<asin:string>" in plan
    assert "ReadSchema: struct<asin:string,overall:double>" in plan


@pytest.mark.parametrize("name", ["helpful", "top_words"])
def test_top_k_is_limited_before_the_shuffle(spark, sf001, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(_lazy_jobs(spark, sf001)[name])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_are_one_job_each(spark, sf001):
    p = read_table(spark, sf001, "product")
    r = read_table(spark, sf001, "review")
    for df in (reports.rating_report_of(p, r), reports.category_rank_report_of(p)):
        assert df.count() == 1


def test_job_registry_and_command_line(capsys):
    from shelfwise.__main__ import main
    from shelfwise.jobs import JOBS
    assert len(JOBS) >= 74 and all(callable(f) for f in JOBS.values())
    assert main(["list"]) == 0
    assert "rating_report" in capsys.readouterr().out.split()


def test_command_line_runs_a_job_and_writes_its_output(spark, sf001, capsys):
    import tempfile
    from shelfwise.__main__ import main
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/preview"
    assert main(["run", "catalog_preview", sf001, "--output", out, "--param", "n=3"]) == 0
    assert spark.read.parquet(out).count() == 3
    assert "pos" in capsys.readouterr().out


def test_every_job_says_what_it_does():
    from shelfwise.jobs import BLOCKS, JOBS
    missing = [name for name, job in {**JOBS, **BLOCKS}.items()
               if not (job.__doc__ or "").strip()]
    assert missing == []
