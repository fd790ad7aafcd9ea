"""Property tests: small random catalogues (made up by the test, with repeated
rows, self references, unknown keys, NULL and empty lists) against a
brute-force Python version of the same rules."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.operators import relations
from shelfwise.sources.tables import PRODUCT

KEYS = ["K0", "K1", "K2", "K3", "K4"]

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(KEYS),
        st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 10.0])),
        st.one_of(
            st.none(),
            st.dictionaries(
                st.sampled_from(["also_viewed", "bought_together", "also_bought"]),
                st.one_of(st.none(), st.lists(st.sampled_from(KEYS + ["ZZ"]), max_size=5)),
                max_size=3)),
    ),
    min_size=1, max_size=12)


def _brute_related(rows):
    priced = [(k, p) for k, p, _ in rows if p is not None]
    out = []
    for asin, _, related in rows:
        lst = (related or {}).get("also_viewed")
        count = len(lst) if lst else None
        pairs = [p for e in (lst or []) for k, p in priced if k == e]
        out.append((asin, count, sum(pairs) / len(pairs) if pairs else None))
    return sorted(out, key=repr)


def _brute_bundle(rows):
    mins = {}
    for k, p, _ in rows:
        if p is not None:
            mins[k] = min(p, mins.get(k, p))
    out = []
    for asin, price, related in rows:
        lst = (related or {}).get("bought_together")
        if price is None or not lst:
            continue
        members = {e for e in lst if e != asin}
        priced = [mins[m] for m in members if m in mins]
        out.append((asin, len(members), len(priced), price + sum(priced)))
    return sorted(out, key=repr)


def _frame(spark, rows):
    data = [(k, "t", p, None, None, None, None, r, None) for k, p, r in rows]
    return spark.createDataFrame(data, PRODUCT)


def _close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return a == pytest.approx(b)
    return a == b


@settings(max_examples=10, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_related_price_features_match_brute_force(spark, rows):
    got = sorted((tuple(r) for r in relations.related_price_features(_frame(spark, rows)).collect()),
                 key=repr)
    want = _brute_related(rows)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(x, y) for x, y in zip(g, w)), (g, w)


@settings(max_examples=10, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_bundle_price_matches_brute_force(spark, rows):
    got = sorted((tuple(r) for r in relations.bundle_price(_frame(spark, rows)).collect()), key=repr)
    want = _brute_bundle(rows)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(x, y) for x, y in zip(g, w)), (g, w)


ranks_strategy = st.lists(
    st.tuples(st.sampled_from(KEYS),
              st.one_of(st.none(), st.dictionaries(st.sampled_from(["A", "B", "C"]),
                                                   st.one_of(st.none(), st.integers(1, 6)),
                                                   max_size=3))),
    min_size=1, max_size=15)


def _brute_percentile(rows):
    best = []
    for asin, ranks in rows:
        if ranks:
            cat, rank = next(iter(ranks.items()))
            if rank is not None:
                best.append((asin, cat, rank))
    out = []
    for asin, cat, rank in best:
        same = [r for _, c, r in best if c == cat]
        pos = 1 + sum(1 for r in same if r < rank)
        n = len(same)
        out.append((asin, cat, rank, n, pos, 0.0 if n == 1 else (pos - 1) / (n - 1)))
    return sorted(out, key=repr)


@settings(max_examples=8, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ranks_strategy)
def test_sales_rank_percentile_matches_brute_force(spark, rows):
    from pyspark.sql import functions as F
    from shelfwise.functions.nested import first_map_entry
    from shelfwise.operators.ordering import rank_within_group
    # Maps are built from ordered entry lists: Python dicts do not keep their
    # order on the way into a Spark map.
    entries = [(a, None if r is None else [(k, v) for k, v in r.items()]) for a, r in rows]
    df = spark.createDataFrame(
        entries, "asin string, e array<struct<key:string,value:int>>").select(
        "asin", F.map_from_entries("e").alias("salesRank"))
    e = first_map_entry("salesRank")
    best = df.select("asin", e["key"].alias("c"), e["value"].alias("r")).where(
        F.col("c").isNotNull() & F.col("r").isNotNull())
    ranked = rank_within_group(best, "c", "r", bucket_bits=1).select(
        "asin", "c", "r", "n_in_group", "rank_pos",
        F.when(F.col("n_in_group") == 1, F.lit(0.0)).otherwise(
            (F.col("rank_pos") - 1) / (F.col("n_in_group") - 1)))
    got = sorted((tuple(r) for r in ranked.collect()), key=repr)
    assert got == _brute_percentile(rows)


reviews_strategy = st.lists(
    st.tuples(st.sampled_from(["R1", "R2", "R3"]), st.sampled_from(["K0", "K1"]),
              st.integers(0, 3), st.integers(0, 3), st.integers(0, 2), st.sampled_from(["a", "b"])),
    min_size=1, max_size=25)


@settings(max_examples=8, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=reviews_strategy)
def test_top_helpful_matches_brute_force(spark, rows):
    from shelfwise.operators.reviews import top_helpful
    from shelfwise.sources.tables import REVIEW
    data = [(rid, asin, None, [h, h + extra], text, 5.0, "s", t, "x")
            for rid, asin, h, extra, t, text in rows]
    got = top_helpful(spark.createDataFrame(data, REVIEW), k=3).collect()
    distinct = [(d[0], d[1], d[2], list(d[3]), *d[4:]) for d in
                sorted({(*d[:3], tuple(d[3]), *d[4:]) for d in data}, key=repr)]
    for asin in {d[1] for d in distinct}:
        mine = sorted((d for d in distinct if d[1] == asin),
                      key=lambda d: (-d[3][0], d[3][1], d[7], d[0]))
        want_keys = [(-d[3][0], d[3][1], d[7], d[0]) for d in mine[:3]]
        have = sorted((r for r in got if r["asin"] == asin), key=lambda r: r["rank"])
        assert [(-r["helpful_votes"], r["total_votes"], r["unixReviewTime"], r["reviewerID"])
                for r in have] == want_keys
