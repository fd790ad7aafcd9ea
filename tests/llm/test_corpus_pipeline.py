"""The stages fit together and their decisions take effect."""

from __future__ import annotations

import corpus_pipeline
from corpus_pipeline import STAGES, run


def test_stages_take_effect(spark, tmp_path):
    text = lambda i: " ".join(f"word{i * 1000 + k} the" for k in range(40))
    docs = [(i, text(i), "en", f"s{i % 3}", 9) for i in range(60)]
    item = "a question of the benchmark that no training document should ever hold in its text"
    docs += [(100, text(5) + " more", "en", "s0", 9), (101, "12 ..", "en", "s0", 9), (102, None, None, None, None),
             (103, text(103) + " " + item, "en", "s1", 9), (104, text(104), None, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in STAGES[:3]:
        columns, kept = kept.columns, stage(spark, kept, str(tmp_path))
        assert kept.columns == columns
    clean = {*range(60), 104}
    assert {r.doc_id for r in kept.collect()} == clean
    rows = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} <= clean and len(rows) > 60
    assert sum(r.n_tokens for r in rows) == max(r.start + r.n_tokens for r in rows)


def test_stage_names_are_unique():
    assert len({name for name, _ in corpus_pipeline.STAGES}) == len(STAGES) == 5


def test_an_unlabelled_corpus_keeps_its_texts(spark):
    docs = spark.createDataFrame([(i, f"text number {i} of some length", None) for i in range(20)] + [(20, None, None), (21, "12 .", None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identified(spark, docs, "").collect()} == set(range(20))


def test_columns_named_like_those_of_the_stage_come_back_unchanged(spark):
    rows = [(1, "the dog and the cat", "en", "mine", 7), (2, None, "en", "x", 8), (3, "собака и кошка живут в доме", None, "x", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, Language string, language_ int")
    got = corpus_pipeline.identified(spark, docs, "")
    assert got.schema == docs.schema and [tuple(r) for r in got.collect()] == rows[:1]


def test_empty_corpus(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert run(spark, str(tmp_path)).count() == 0
