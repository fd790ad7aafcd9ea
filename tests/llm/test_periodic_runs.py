"""Runs against trying every start and every period."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm.periodic_runs import collapse, periodic_runs, run_report, runs_of


def brute(words, repeats=4, least=6):
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > i and end + q - i >= max(least, repeats * q):
                found.setdefault((i, end + q - i), q)
            i = max(end, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=1), max_size=60), st.integers(3, 5), st.integers(1, 9))
def test_few_words(words, repeats, least):
    assert list(runs_of(pa.array([" ".join(words)]), repeats, least)) == [brute(words, repeats, least)]


def test_planted_runs_in_many_texts():
    rng = random.Random(4)
    texts = []
    for _ in range(300):
        words = []
        for _ in range(rng.randint(0, 6)):
            period = [f"w{rng.randint(0, 12)}" for _ in range(rng.choice([1, 2, 3, 7, 30]))]
            words += (period * 12)[:int(len(period) * rng.uniform(1, 11))] + [f"w{rng.randint(0, 30)}" for _ in range(rng.randint(0, 9))]
        texts.append(words)
    assert list(runs_of(pa.array([" ".join(t) for t in texts]))) == [brute(t) for t in texts]


@pytest.mark.parametrize("text", ["the " * 60_000, " ".join(f"x{i} a a a a a a" for i in range(9000)),
                                  " ".join(f"w{i}" for i in range(5000)) + " " + " ".join(f"w{i}" for i in range(5000))])
def test_very_long_texts(text):
    words = text.split()
    if words[0] == "the":
        want = [(0, 60_000, 1)]
    elif words[0] == "x0":
        want = [(7 * i + 1, 6, 1) for i in range(9000)]
    else:
        want = []
    assert list(runs_of(pa.array([text]))) == [want]


def test_collapse():
    text = "x  a b\ta b a b a b\n a y y y y y y"
    runs = brute(text.split())
    assert runs == [(1, 9, 2), (10, 6, 1)] and collapse(text, runs) == "x a b y"


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n "), (None, "go " * 6), (4, "go " * 5), (4, "Go go " * 9), (5, "é ü " * 9), (5, "a\u00a0b " * 6)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, runs string, collapsed int")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert sorted(got, key=str) == sorted([
        (1, [], ""), (2, [], ""), (3, [], ""), (None, [(0, 6, 1)], "go"), (4, [], "go go go go go"), (4, [(0, 18, 2)], "Go go"),
        (5, [(0, 18, 2)], "é ü"), (5, [(0, 6, 1)], "a\u00a0b")], key=str)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_report_names_the_run_with_most_repeats(spark):
    docs = spark.createDataFrame([(1, "a b " * 5 + "c " * 6 + "d e " * 6), (2, None)], "doc_id long, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    first, second = run_report(docs).orderBy("doc_id").collect()
    assert tuple(first) == (1, 3, 10, 6, 1, 6000, digest("0,10,2\n10,6,1\n16,12,2\n"), digest("a b c d e"))
    assert tuple(second) == (2, 0, None, None, None, None, digest(""), digest(""))
