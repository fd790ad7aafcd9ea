"""Held-out accuracy, and what the filter may and may not get wrong."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from shelfwise.llm.language import LanguageFilter, document_languages, fit_language_filter, identify_languages

SCHEMA = "doc_id long, text string, lang string, language string, score string"


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [r for r in document_languages(spark, folder).collect() if r.held_out and r.lang_pred != "und"]
    assert len(rows) > 100
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in rows]) >= 0.97


def test_filter_reports_every_language_of_an_ngram():
    rng = np.random.default_rng(3)
    sets = {f"l{i:02}": rng.integers(1, 2**32, 500, dtype=np.uint32) for i in range(64)}
    made = LanguageFilter.build(sets)
    for bit, grams in enumerate(sets.values()):
        assert (made.languages_of(grams) >> np.uint64(bit) & np.uint64(1)).all()
    other = made.languages_of(rng.integers(1, 2**32, 20_000, dtype=np.uint32))
    share = [(other >> np.uint64(b) & np.uint64(1)).mean() for b in range(64)]
    assert np.allclose(share, made.false_positives(), atol=1e-3)


def test_texts_do_not_influence_each_other():
    made = LanguageFilter.build({"a": np.array([int.from_bytes(b"abcd", "little")], dtype=np.uint32)})
    assert made.shares(pa.array(["abcd", None, "ab", "cd", "", "abcd"]))[:, 0].round(1).tolist() == [
        made.shares(pa.array([t], pa.string()))[0, 0].round(1) for t in ["abcd", None, "ab", "cd", "", "abcd"]]


def test_odd_rows(spark):
    rows = [(i, t, lang, "x", None) for i, (t, lang) in enumerate(
        [("der hund und die katze " * 3, "de"), ("the dog and the cat " * 3, "en"), (None, "en"), ("", None), ("12 ?!", "de"), ("Dog", None),
         ("the cat " * 50000, None)])] + [(None, "die katze", "de", "", "")]
    frame = spark.createDataFrame(rows + rows[:2], SCHEMA)
    got = identify_languages(frame, fit_language_filter(frame))
    assert got.columns == ["doc_id", "text", "lang", "score", "language"]
    named = {r.doc_id: r.language.name for r in got.collect()}
    assert named == {0: "de", 1: "en", 2: "und", 3: "und", 4: "und", 5: "en", 6: "en", None: "de"}
    none = spark.createDataFrame([], SCHEMA)
    assert identify_languages(none, fit_language_filter(none)).count() == 0
    assert {r.language.name for r in identify_languages(frame, fit_language_filter(none)).collect()} == {"und"}


def test_more_languages_than_a_word_has_bits(spark):
    rng = np.random.default_rng(8)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    words = {f"l{i:03}": ["".join(rng.choice(letters, 6)) for _ in range(40)] for i in range(150)}
    text = lambda lang: " ".join(rng.choice(words[lang], 30))
    learn = spark.createDataFrame([(i * 150 + j, text(lang), lang, "", "") for i in range(3) for j, lang in enumerate(words)], SCHEMA)
    ask = spark.createDataFrame([(j, text(lang), lang, "", "") for j, lang in enumerate(words)], SCHEMA)
    model = fit_language_filter(learn)
    assert len(model.languages) == 150 and model.table.shape[0] == 3
    assert all(r.language.name == r.lang for r in identify_languages(ask, model).collect())


def test_a_language_never_learned_is_foreign(spark):
    learned = spark.createDataFrame([(1, "the dog and the cat " * 9, "en", "", "")], SCHEMA)
    rows = [(1, "собака и кошка живут в доме", None, "", ""), (2, "кот", None, "", ""), (3, "a dog", None, "", "")]
    got = identify_languages(spark.createDataFrame(rows, SCHEMA), fit_language_filter(learned))
    assert {r.doc_id: r.language.foreign for r in got.collect()} == {1: True, 2: False, 3: False}
