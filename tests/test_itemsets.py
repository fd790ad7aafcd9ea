"""Frequent sets against counting every set."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from shelfwise.operators.itemsets import frequent_rules
from shelfwise.plans.recommend import frequent_product_sets


def brute(rows, least):
    baskets = defaultdict(set)
    for basket, item in rows:
        baskets[basket].add(item)
    held = defaultdict(set)
    for basket, items in baskets.items():
        for item in items:
            held[frozenset([item])].add(basket)
    level = {s: b for s, b in held.items() if len(b) >= least}
    known, singles = dict(level), dict(level)
    while level:
        bigger = {}
        for s, b in level.items():
            for one, c in singles.items():
                if not one <= s and len(b & c) >= least:
                    bigger[s | one] = b & c
        known |= bigger
        level = bigger
    out = {}
    for s, b in known.items():
        for item in s if len(s) > 1 else ():
            rest = s - {item}
            confidence = len(b) / len(known[rest])
            out[tuple(sorted(rest)), item] = (len(b), confidence, confidence * len(baskets) / len(singles[frozenset([item])]))
    return out


def check(got, want):
    assert len(got) == len(want)
    for r in got:
        n, confidence, lift = want[tuple(r.antecedent), r.consequent]
        assert (r.n_together, r.confidence, r.lift) == (n, pytest.approx(confidence), pytest.approx(lift))


def test_sets_of_every_size(spark):
    rng = random.Random(3)
    rows = [(f"r{i}", f"p{x}") for i in range(200) for x in rng.sample(range(12), rng.randint(0, 8))] + [("one", "p1"), ("one", "p1")]
    rows += [(f"r{i}", item) for i in range(10) for item in ("x", "y")] + [(f"r{i}", "z") for i in range(9)]
    want = brute(rows, 10)
    assert max(len(a) for a, _ in want) >= 3 and (("x",), "y") in want and not any("z" in a or "z" == c for a, c in want)
    check(frequent_rules(spark.createDataFrame(rows, "b string, i string"), "b", "i", 10).collect(), want)


def test_a_basket_of_thousands_of_items(spark):
    """One basket holds all items, and each couple of neighbours has one of its own."""
    rows = [("all", f"p{i}") for i in range(12000)] + [(f"r{i // 2}", f"p{i}") for i in range(12000)]
    got = {(*r.antecedent, r.consequent): r.n_together for r in frequent_rules(spark.createDataFrame(rows, "b string, i string"), "b", "i", 2).collect()}
    assert got == {(f"p{i}", f"p{i ^ 1}"): 2 for i in range(12000)}


def test_too_few_baskets(spark):
    for rows in ([], [("a", "x"), ("a", "y")]):
        assert frequent_rules(spark.createDataFrame(rows, "b string, i string"), "b", "i", 2).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reviews(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/review.parquet").select("reviewerID", "asin").collect()]
    check(frequent_product_sets(spark, data_dir).collect(), brute(rows, 10))
