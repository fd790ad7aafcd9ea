"""Line removal equals a plain search, also after documents are added or deleted."""

from __future__ import annotations

import random
import re

import numpy as np

from shelfwise.llm import line_index as module
from shelfwise.llm.line_index import CuckooFilter, LineIndex

SCHEMA = "doc_id long, text string, drops string, a string"


def brute(docs, held):
    """``docs`` cleaned against all documents ``held``."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for d, t in held:
        for line in (t or "").split("\n") if d is not None else []:
            holders.setdefault(key(line), set()).add(d)
    out = []
    for d, t in docs:
        lines = (t or "").split("\n")
        left = [x for x in lines if d is None or len(key(x)) < 10 or min(holders[key(x)]) == d]
        out.append((d, "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(map(str, out))


def frame(spark, docs):
    return spark.createDataFrame([(*d, "x", None) for d in docs], SCHEMA)


def test_add_and_delete(spark, tmp_path):
    rng = random.Random(4)
    lines = [f"{w} éé common line" for w in "abcdefghijk"] + ["short", "", "ä" * 9, "Ä" * 10, "ä" * 10, "  A éé Common line\r"]
    docs = [(i, "\n".join(rng.choice(lines) if rng.random() < 0.5 else f"own line number {i} {rng.random()}"
                          for _ in range(rng.randrange(1, 12)))) for i in range(80)]
    docs += [(100, None), (101, ""), (102, "\n\n"), (None, lines[0]), (103, (lines[0] + "\n") * 3000), docs[3]]
    rng.shuffle(docs)
    docs = [d for d in docs if d[0] != 3] + [d for d in docs if d[0] == 3]  # a repeated row belongs to one batch
    index = LineIndex(spark, str(tmp_path / "lines"))
    first, second = docs[:40], docs[40:]
    index.add(frame(spark, first))
    assert sorted(map(str, map(tuple, index.clean(frame(spark, first)).collect()))) == brute(first, first)
    index.add(frame(spark, second))
    assert sorted(map(str, map(tuple, index.clean(frame(spark, docs)).collect()))) == brute(docs, docs)
    gone = {d for d, _ in docs if d is not None and d % 3 == 0}
    index.delete(spark.createDataFrame([(d,) for d in gone], "id long"))
    left = [d for d in docs if d[0] not in gone]
    assert sorted(map(str, map(tuple, index.clean(frame(spark, left)).collect()))) == brute(left, left)
    # What was deleted can come back.
    back = [d for d in docs if d[0] in gone]
    index.add(frame(spark, back))
    assert sorted(map(str, map(tuple, index.clean(frame(spark, docs)).collect()))) == brute(docs, docs)


def test_batches_of_any_size_find_each_other(spark, tmp_path, monkeypatch):
    """Filters are read: a line that none reports is taken for new, whatever the tables say."""
    monkeypatch.setattr(module, "SHARD_LINES", 40)
    rng = random.Random(9)
    docs = [(i, "\n".join(f"line of text {rng.randrange(900)}" for _ in range(rng.randrange(9)))) for i in range(260)]
    index = LineIndex(spark, str(tmp_path / "lines"))
    for part in (docs[:3], docs[3:200], docs[200:210], docs[210:]):
        index.add(frame(spark, part))
    assert {r.shards for r in index.filters().collect()} >= {1, 16}
    assert index.filters().count() > 16 and index.holders().groupBy("a", "b").agg({"batch": "count"}).count() == index.counts().count()
    assert index.holders().select("a", "b", "batch").distinct().count() == index.counts().count()  # one batch per line
    assert sorted(map(str, map(tuple, index.clean(frame(spark, docs)).collect()))) == brute(docs, docs)


def test_empty_table(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path / "none"))
    index.add(frame(spark, []))
    assert index.clean(frame(spark, [])).count() == 0


def test_filter_finds_all_it_holds():
    rng = np.random.default_rng(1)
    values, others = rng.integers(-2**63, 2**63, (2, 20_000))
    made = CuckooFilter.build(values)
    assert made.holds(values).all() and made.holds(others).mean() < 0.001
    for v in values[:10_000].tolist():
        made.remove(v)
    assert made.holds(values[10_000:]).all() and made.holds(values[:10_000]).mean() < 0.001
