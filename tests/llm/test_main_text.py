"""Articles of made-up pages, marked up well, badly or not at all."""

from __future__ import annotations

import re
import html
import os
import time

from shelfwise.llm.main_text import extract_main_text, main_text, page_texts

LONG = "The history of the town is that of a place in which all of the roads met, and it was for the trade on them that it grew. "


def test_article_element():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar"><header><h1>Site</h1><p>{LONG}</p></header>
    <nav><ul><li><a href=/>Home</a><li><a href=/a>About</a></ul></nav><div class="cookie-notice">{LONG}</div>
    <article><header><h1>Short &amp; sweet</h1></header><p>One  <b>t</b>wo<br>three&nbsp;four.<p>Ok.<div class=ad>Buy now! {LONG}</div>
    <script>var t = "</p><p>no</p>";</script><!-- <p>no</p> --><ul><li>First<li>Second <a href=x>link</a> inside</ul>
    <form><p>Your name</p></form><p>{LONG}</p><table><tr><td>a<td>b<tr><td>c</table></article>
    <section id="comments"><article class="comment"><p>{LONG}</p></article></section><aside>{LONG}</aside><footer>&copy; me"""
    assert main_text(page).split("\n") == ["Short & sweet", "One two three four.", "Ok.", "First", "Second link inside", LONG.strip(), "a b", "c"]


def test_blocks_without_article_element():
    links = "".join(f"<div><a href={i}>Story number {i}</a></div>" for i in range(9))
    page = f"<div>{links}</div><h1>A heading</h1><div>{LONG * 2}</div><div>Yes, it was.</div><div>{LONG}</div>{links}<div>All rights reserved</div>{links}"
    assert main_text(page).split("\n") == ["A heading", (LONG * 2).strip(), "Yes, it was.", LONG.strip()]


def test_language_without_known_stop_words():
    text = "Город стоял на дороге, по которой везли товары, и рос вместе с торговлей. " * 4
    assert main_text(f"<div><a href=/>Главная</a></div><div>{text}</div>") == text.strip()


def test_nothing_to_extract():
    for page in (None, "", " ", "<nav>Menu</nav>", "<script>never closed", "<!-- never closed", "<p", "<div hidden>" + LONG):
        assert main_text(page) == ""


def test_time_grows_with_the_page():
    began = time.time()
    for piece in ("<div>", "<p>a", "<li>a", "</div>", "<a b='>", "<!--", "<script>", "&amp", "<", '<a href="', "<ul><li>"):
        main_text(piece * 100_000)
    assert time.time() - began < 30


def test_odd_rows(spark):
    rows = [(1, "u", None), (1, None, ""), (None, "u", "<article><p>é 𝄞</p></article>"), (3, "u", "<article>" + "<p>Word.</p>" * 50_000)]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, text string, n_chars int")
    got = {(r.page_id, r.url): (r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    assert got == {(1, "u"): ("", 0), (1, None): ("", 0), (None, "u"): ("é 𝄞", 3), (3, "u"): ("\n".join(["Word."] * 50_000), 299_999)}
    assert extract_main_text(pages.limit(0)).count() == 0


def test_crawled_pages(spark):
    """Their articles lie between plain tags, so a few replacements give the same text."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = page_texts(spark, folder).collect()
    assert len(got) == len(pages) > 100
    for r in got:
        article = re.search(r"<article>(.*)</article>", pages[r.page_id], re.S)[1]
        lines = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>", "", article.replace("<br>", " ")))
        lines = [" ".join(html.unescape(line).split()) for line in lines]
        assert r.text == "\n".join(filter(None, lines)) and r.n_chars == len(r.text)
