"""Benchmark passages are found exactly as a word-by-word search finds them."""

from __future__ import annotations

import random
import re

import pytest

from shelfwise.llm.decontaminate import contamination, decontaminate

DOCS = "doc_id long, text string, source string, n_words string"
ITEMS = "item_id long, text string, spans string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, size):
    found, hit, named = words(text), set(), set()
    for item, item_text in items:
        want = words(item_text)
        length = min(size, len(want))
        keys = {tuple(want[i:i + length]) for i in range(len(want) - length + 1)} if length else set()
        for i in range(len(found) - length + 1):
            if tuple(found[i:i + length]) in keys:
                hit.update(range(i, i + length))
                named.add(str(item))
    return len(found), len(hit), sorted(named)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    some = ["Ünit", "a", "b7", "CC", "d", "éa", "zz"]
    text = lambda n: "".join(rng.choice(some) + rng.choice([" ", ", ", "\n", " - "]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([12, 15, 10, 4, 11, 25])] + [(6, ""), (7, None), (2, text(11))]
    docs = [(i, text(rng.randrange(60))) for i in range(60)]
    docs += [(100 + i, text(9) + (t or "") + " " + text(20)) for i, (_, t) in enumerate(items)]
    docs += [(200, None), (201, ""), (202, " .,"), (203, "a b7 " * 20000), (0, docs[0][1]), (None, items[0][1])]
    return docs, items


@pytest.mark.parametrize("part_bytes", [1 << 20, 150])
def test_matches_word_by_word_search(spark, rows, part_bytes):
    docs, items = rows
    got = contamination(spark.createDataFrame([(*d, None, "x") for d in docs], DOCS),
                        spark.createDataFrame([(*i, None) for i in items], ITEMS), 10, part_bytes).collect()
    want = sorted((str(d), *map(str, brute(t, items, 10))) for d, t in docs)
    assert sorted((str(r.doc_id), str(r.n_words), str(r.n_hit), str(r["items"])) for r in got) == want


@pytest.mark.parametrize("part_bytes", [1 << 20, 150])
def test_removal_leaves_clean_documents_alone(spark, rows, part_bytes):
    docs, items = rows
    frame = spark.createDataFrame([(*d, "s", None) for d in docs], DOCS)
    bench = spark.createDataFrame([(*i, None) for i in items], ITEMS)
    clean = [(d, t) for d, t in docs if not brute(t, items, 10)[1]]
    kept = decontaminate(frame, bench, "documents", part_bytes=part_bytes)
    assert kept.columns == frame.columns
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, clean))
    cut = decontaminate(frame, bench, "spans", part_bytes=1 << 20).collect()
    assert len(cut) == len(docs)
    assert {(r.doc_id, r.text) for r in cut} >= set(clean)
    for (d, t), r in zip(sorted(docs, key=str), sorted(((r.doc_id, r.text) for r in cut), key=str)):
        n, hit, _ = brute(t, items, 10)
        if d != 0:
            assert len(words(r[1])) == n - hit


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert contamination(docs, bench).count() == 0
    one = spark.createDataFrame([(1, "a b", None, None)], DOCS)
    assert contamination(one, bench).first().n_hit == 0
    assert decontaminate(one, bench).count() == 1
