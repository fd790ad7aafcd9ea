"""Shifts, periods and triangles on small made-up inputs."""

from __future__ import annotations

import os
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from shelfwise.operators.periods import daily_summaries, distinct_between
from shelfwise.operators.shifts import shift_points
from shelfwise.operators.triangles import clustering
from shelfwise.plans.activity import distinct_reviewers_by_period
from pyspark.sql import functions as F

START = date(2012, 1, 1)


def test_planted_shifts_are_found(spark):
    rng = np.random.default_rng(2)
    rows = []
    for p in range(40):
        at = int(rng.integers(60, 240))
        for day in range(300):
            rows.append((f"p{p}", START + timedelta(day), float(rng.choice([4, 5] if day < at else [1, 2, 3])), at))
    got = shift_points(spark.createDataFrame([r[:3] for r in rows], "asin string, day date, value double"), "asin").collect()
    truth = {r[0]: r[3] for r in rows}
    assert len(got) == 40 and all(abs((r.shift_day - START).days - truth[r.asin]) <= 2 and r.strength > 0.6 for r in got)


def test_equal_splits_take_the_earliest_day(spark):
    day = lambda i: START + timedelta(i)
    rows = [("tie", day(i), v) for i, v in enumerate([1.0, 2.0, 1.0] * 4)] + [("flat", day(i), 3.0) for i in range(20)]
    rows += [("one day", day(0), float(i % 5)) for i in range(20)] + [("few", day(i), float(i)) for i in range(9)]
    rows += [("clear", day(i // 6), 1.0 if i < 6 else 5.0) for i in range(12)]
    got = {r.asin: r for r in shift_points(spark.createDataFrame(rows, "asin string, day date, value double"), "asin").collect()}
    assert set(got) == {"tie", "clear"} and got["tie"].shift_day == day(1)
    assert tuple(got["clear"])[1:] == (day(1), 6, 1.0, 6, 5.0, 1.0)


def test_any_period_within_the_error(spark, sf001):
    review = pd.read_parquet(f"{sf001}/review.parquet", columns=["reviewerID", "unixReviewTime"])
    review["month"] = pd.to_datetime(review.unixReviewTime, unit="s").dt.to_period("M")
    rows = {pd.Period(r.month, "M"): r for r in distinct_reviewers_by_period(spark, sf001).collect()}
    assert {m: r.n_reviews for m, r in rows.items()} == review.groupby("month").size().to_dict()
    for month, r in rows.items():
        for estimate, since in ((r.est_month, month), (r.est_year, month - 11), (r.est_so_far, review.month.min())):
            exact = review[(review.month >= since) & (review.month <= month)].reviewerID.nunique()
            assert abs(estimate - exact) <= 0.05 * exact
    days = daily_summaries(spark.createDataFrame([(START + timedelta(i % 9), f"r{i % 20}") for i in range(400)], "d date, r string"), F.col("d"), "r")
    assert distinct_between(days, START, START + timedelta(9)) == 20 and distinct_between(days, START - timedelta(9), START - timedelta(1)) == 0


def test_triangles_around_a_hub(spark):
    rng = np.random.default_rng(4)
    links = {("hub", f"n{i}") for i in range(300)} | {(f"n{a}", f"n{b}") for a, b in rng.integers(0, 300, (900, 2))} | {("lone", "n1")}
    near: dict = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    rows = [*links, ("n1", "hub"), ("n1", None), (None, "n1"), ("self", "self")]
    got = clustering(spark.createDataFrame(rows, "x string, y string")).collect()
    assert len(got) == len(near)
    for r in got:
        n = near[r.node]
        triangles = sum(len(near[x] & n) for x in n) // 2
        assert (r.n_neighbours, r.n_triangles) == (len(n), triangles)
        assert r.clustering == (pytest.approx(triangles / (len(n) * (len(n) - 1) / 2)) if len(n) > 1 else None)
    assert clustering(spark.createDataFrame([], "x string, y string")).count() == 0
