"""Bursts of reviews, also when late reviews join two runs. All reviews are made up."""

from __future__ import annotations

import os
import tempfile
from datetime import date, timedelta

from shelfwise.session import session_settings
from shelfwise.sources.tables import REVIEW
from shelfwise.streaming.bursts import review_bursts

START = date(2010, 1, 1)


def _arrive(spark, folder, rows):
    """Add reviews (product, day, reviewer) to those in ``folder``."""
    os.makedirs(f"{folder}/review.parquet", exist_ok=True)
    seconds = lambda day: None if day is None else ((START - date(1970, 1, 1)).days + day) * 86400
    spark.createDataFrame([(who, asin, None, [0, 0], "", 5.0, "", seconds(day), "") for asin, day, who in rows], REVIEW).coalesce(
        1).write.mode("append").parquet(f"{folder}/review.parquet")


def test_visits_are_shuffled_once_when_read(spark):
    """By product and day, both to add them up and to count the reviewers of dense runs."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _arrive(spark, folder, [("p", 0, "a"), ("p", 100, "a"), ("p", 100, "b"), ("p", 101, "c")])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        found = review_bursts(spark, folder)
        assert [(r.n_reviews, r.n_reviewers) for r in found.collect()] == [(3, 3)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange [asin" in plan and "hashpartitioning(visit" not in plan


def test_reviews_with_missing_values_and_repeats(spark):
    """Undated reviews make bursts stand out less. Repeats and unknown reviewers add reviews, not reviewers."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    burst = [(100, "a"), (100, "a"), (101, "b"), (101, None), (102, "c")]
    _arrive(spark, folder, [(asin, day, who) for asin in ("p", "undated", None) for day, who in [(0, "a"), *burst]])
    _arrive(spark, folder, [("undated", None, f"u{i}") for i in range(6)] + [("few", 0, "a")] + [("few", 50, who) for who in ("a", "b", None, "a")])
    found = {r.asin: ((r.first_day - START).days, (r.last_day - START).days, r.n_reviews, r.n_reviewers, round(r.times_usual, 6))
             for r in review_bursts(spark, folder).collect()}
    assert found == {"p": (100, 102, 5, 3, round(5 / 3 * 103 / 6, 6)), "undated": (100, 102, 5, 3, round(5 / 3 * 103 / 12, 6))}


def test_late_reviews_join_runs(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def arrive(days):
        rows = [(f"r{i}", "p", None, [0, 0], "", 5.0, "", (START + timedelta(day) - date(1970, 1, 1)).days * 86400, "") for i, day in enumerate(days)]
        spark.createDataFrame(rows, REVIEW).coalesce(1).write.mode("append").parquet(f"{folder}/review.parquet")
        return sorted(((r.first_day - START).days, (r.last_day - START).days, r.n_reviews, r.n_reviewers, round(r.times_usual, 6))
                      for r in review_bursts(spark, folder).collect())

    os.makedirs(f"{folder}/review.parquet")
    usual = lambda n, length: round(n / length * 1000 / total, 6)
    total = 8
    assert arrive([0, 100, 101, 101, 108, 109, 109, 999]) == [(100, 101, 3, 3, usual(3, 2)), (108, 109, 3, 3, usual(3, 2))]
    total = 10  # days 104 and 106 close the gap of six days
    assert arrive([104, 106]) == [(100, 109, 8, 7, usual(8, 10))]
    assert arrive([]) == [(100, 109, 8, 7, usual(8, 10))]
