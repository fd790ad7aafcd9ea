"""Column helpers on small made-up rows, including the odd cases."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from shelfwise.functions import (
    first_map_entry, first_nested, list_size_or_null, map_list, review_time_text, tokenize,
    utc_date, word_count)


def test_first_nested(spark):
    df = spark.sql("""SELECT * FROM VALUES
        (1, array(array('x', 'y'), array('z'))), (2, CAST(NULL AS ARRAY<ARRAY<STRING>>)),
        (3, CAST(array() AS ARRAY<ARRAY<STRING>>)), (4, array(CAST(array() AS ARRAY<STRING>))),
        (5, array(array(''))), (6, array(CAST(array() AS ARRAY<STRING>), array('w'))),
        (7, array(array(CAST(NULL AS STRING), 'v'))) AS t(id, c)""")
    got = dict(df.select("id", first_nested("c").alias("f")).collect())
    assert got == {1: "x", 2: None, 3: None, 4: None, 5: None, 6: None, 7: None}


def test_first_map_entry_keeps_stored_order(spark):
    df = spark.sql("""SELECT * FROM VALUES
        (1, map('z', 3, 'a', 1, 'm', 2)), (2, CAST(map() AS MAP<STRING, INT>)),
        (3, CAST(NULL AS MAP<STRING, INT>)), (4, map('k', CAST(NULL AS INT))) AS t(id, m)""")
    e = first_map_entry("m")
    got = {r["id"]: (r["k"], r["v"]) for r in df.select("id", e["key"].alias("k"),
                                                      e["value"].alias("v")).collect()}
    assert got == {1: ("z", 3), 2: (None, None), 3: (None, None), 4: ("k", None)}


def test_map_list_and_size(spark):
    df = spark.sql("""SELECT * FROM VALUES
        (1, map('also_viewed', array('a', 'a', 'b'))), (2, map('other', array('a'))),
        (3, map('also_viewed', CAST(array() AS ARRAY<STRING>))),
        (4, CAST(NULL AS MAP<STRING, ARRAY<STRING>>)),
        (5, map('also_viewed', CAST(NULL AS ARRAY<STRING>))) AS t(id, r)""")
    rows = df.select("id", map_list("r", "also_viewed").alias("l")).select(
        "id", "l", list_size_or_null("l").alias("n")).collect()
    got = {r["id"]: (r["l"], r["n"]) for r in rows}
    assert got == {1: (["a", "a", "b"], 3), 2: (None, None), 3: (None, None),
                   4: (None, None), 5: (None, None)}


def test_tokenize_matches_python(spark):
    # Made-up titles with double, leading and trailing spaces, a tab and non-ASCII letters.
    titles = ["Red  Piano ", " lead", "a\tb c", "", "İstanbul ΣΑΣ Straße", "ONE"]
    df = spark.createDataFrame([(t,) for t in titles] + [(None,)], "t string")
    got = [r[0] for r in df.select(tokenize("t")).collect()]
    assert got[:-1] == [t.lower().split(" ") for t in titles]
    assert got[-1] is None


def test_word_count(spark):
    df = spark.createDataFrame([("a b",), ("  a\t\tb \r\nc ",), ("",), (None,), ("x,y",)], "t string")
    assert [r[0] for r in df.select(word_count("t")).collect()] == [2, 3, 0, 0, 1]


def test_dates_are_utc(spark):
    df = spark.createDataFrame([(1057276800,), (0,), (1057363199,), (-1,)], "s long")
    rows = df.select(utc_date("s").alias("d"), review_time_text("s").alias("t")).collect()
    assert rows[0]["d"] == datetime.date(2003, 7, 4) and rows[0]["t"] == "07 4, 2003"
    assert rows[1]["d"] == datetime.date(1970, 1, 1)
    assert rows[2]["d"] == datetime.date(2003, 7, 4)
    assert rows[3]["d"] == datetime.date(1969, 12, 31)
    assert df.select(F.lit(1)).count() == 4
