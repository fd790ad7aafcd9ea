"""Searches of the saved index against scoring every review."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest

from shelfwise.operators.text_search import build_text_index, search_texts
from shelfwise.plans.text import review_text_search
from shelfwise.sources.sinks import latest_version


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_scoring_all_reviews(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    words = lambda text: re.findall(r"[^\W_]+", text.lower())
    docs = {tuple(r) for r in spark.read.parquet(f"{data_dir}/review.parquet").select("reviewerID", "asin", "unixReviewTime", "reviewText").collect()}
    docs = [(d, Counter(words(d[3]))) for d in docs if d[3] is not None]
    mean = sum(c.total() for _, c in docs) / len(docs)
    n = Counter(w for _, c in docs for w in c)
    want = []
    for s in spark.read.parquet(f"{data_dir}/searches.parquet").collect():
        asked, hits = set(words(s.words)), []
        for d, c in docs:
            found = [w for w in asked if w in c]
            if found:
                score = sum(math.log(1 + (len(docs) - n[w] + 0.5) / (n[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean)) for w in found)
                hits.append((-round(score, 6), *d))
        want += [(s.search_id, rank, *h[1:4], pytest.approx(-h[0], abs=2e-6)) for rank, h in enumerate(sorted(hits)[:10], 1)]
    assert len(want) > 50
    assert sorted(map(tuple, review_text_search(spark, data_dir).collect())) == sorted(want, key=lambda r: r[:2])


def test_texts_with_a_word_share_rows_of_the_index(spark, tmp_path):
    texts = spark.range(2000).selectExpr("id", "'red cup' AS text")
    build_text_index(texts, ["id"], "text", str(tmp_path))
    saved = spark.read.parquet(latest_version(spark, f"{tmp_path}/postings"))
    assert sum(len(r.texts) for r in saved.collect()) == 4000 and saved.count() < 100
    found = search_texts(spark, str(tmp_path), spark.createDataFrame([(7, "cup")], "search_id long, words string"), ["id"]).collect()
    assert [(r.search_id, r["rank"], r.id) for r in found] == [(7, i + 1, i) for i in range(10)]
