"""Extract the article of a web page by two passes of rules over its text blocks.

A block is the text between two tags that start a new line. The first pass decides on
it by the part of stop words, its length, the part of its text inside links and the kind
of element that holds it. Short blocks that say too little stay open; the second pass
gives them the label of the nearest decided block.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Frequent short words of English, German, Spanish, French, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
the of and to in a is that for it was on with as be at by this are from or an not but
der die das und ist in den von zu mit sich des auf für nicht ein eine als auch es an er
de la que el en y los del se las por un para con no una su al lo como más pero sus le
et les des est dans du pour qui sur pas plus au il ce ne par je avec son mais
di il che è per non sono della con si da come nel alla ha gli ma più
o da em um não uma os no na mais as dos foi ao ele das à seu
van het een dat te zijn op met voor niet aan er om ook dan maar
""".split())

#: Code points below which a block says too little about itself, and from which on it is long.
SHORT, LONG = 70, 200
#: Part of stop words of running text, and of text that may be some.
STOPS, FEW_STOPS = 0.3, 0.15
#: Part of a block's text inside links from which on it is a menu or a list of links.
LINKS = 0.5

#: Elements that start and end a block.
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav noscript object ol p pre search section select summary
svg table tbody tfoot thead tr ul button""".split())
#: Those never part of an article, and roles and words in class names and ids that say the same.
_OUTSIDE = frozenset("nav footer aside form dialog menu noscript object search select svg button".split())
_OUTSIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar toolbar".split())
_OUTSIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar comment
comments respond replies disqus cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup login
share sharing social related recommended breadcrumb breadcrumbs menu nav navbar navigation pagination pager footer toolbar widget
masthead""".split())
_VOID = frozenset(["hr"])
#: Elements that an open one of the same kind ends, unless one of these lies between.
_SIBLINGS = {"li": ("ul", "ol", "menu", "dir"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",)}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea|iframe|noframes|noembed|xmp|template)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""", re.S | re.I | re.X)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class TextBlock:
    """Text of a block, the code points of it inside links, and its place: ``True``
    in an article, ``False`` in a part that never belongs to one, or ``None``."""

    text: str
    linked: int
    place: bool | None
    item: bool
    good: bool | None = field(default=None)


def _place(name: str, attributes: str, outer: bool | None) -> bool | None:
    """Place of what an element holds, given that of the element around it."""
    if name == "main":
        return True
    if outer is False or name in _OUTSIDE or (name == "header" and not outer):
        return False
    for key, value in _ATTRIBUTE.findall(attributes) if attributes and name not in ("html", "body") else ():
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or (key == "aria-hidden" and value == "true") or (key == "style" and re.search(r"display\s*:\s*none", value)):
            return False
        if key == "role":
            if value in ("main", "article"):
                return True
            if value in _OUTSIDE_ROLES:
                return False
        elif key in ("class", "id"):
            # "has-sidebar" tells about a page with one, not about the sidebar.
            names = [n for n in value.split() if not re.match(r"(no|has|with|without)[-_]", n)]
            if any(word in _OUTSIDE_WORDS for n in names for word in re.findall(r"[a-z]+", n)):
                return False
    return True if name == "article" else outer


def text_blocks(page: str) -> list[TextBlock]:
    """All blocks with text of a page, in order. Unclosed and stray tags do no harm."""
    blocks: list[TextBlock] = []
    open_: list[tuple[str, bool | None]] = [("", None)]
    count: dict[str, int] = {}
    parts: list[str] = []
    linked, link, at = 0, False, 0

    def close(name: str) -> None:
        while open_[-1][0] != name:
            count[open_.pop()[0]] -= 1
        count[open_.pop()[0]] -= 1

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                blocks.append(TextBlock(text, linked, open_[-1][1], count.get("li", 0) > 0))
            parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        text = html.unescape(text) if "&" in text else text
        parts.append(text)
        if link:
            linked += len(text.strip())

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            add(page[at:tag.start()])
        at = tag.end()
        name = tag["name"]
        if name is None:
            continue
        name = name.lower()
        if name == "a":
            link = not tag["end"]
        elif name in ("br", "td", "th"):
            parts.append(" ")
        elif name in _BLOCKS:
            flush()
            if tag["end"]:
                if count.get(name):
                    close(name)
                continue
            link = False
            if open_[-1][0] == "p":
                close("p")
            if count.get(name) and name in _SIBLINGS:
                for other, _ in reversed(open_):
                    if other in _SIBLINGS[name]:
                        break
                    if other == name:
                        close(name)
                        break
            if name not in _VOID:
                open_.append((name, _place(name, tag["attributes"], open_[-1][1])))
                count[name] = count.get(name, 0) + 1
    if at < len(page):
        add(page[at:])
    flush()
    return blocks


def _decide(block: TextBlock, stops: float, foreign: bool) -> bool | None:
    """First pass: what a block is by itself, or ``None``. ``foreign``: the page has no
    block of running text in a language whose stop words are known."""
    links = block.linked / len(block.text)
    if block.place is False or (links > LINKS and (block.item or not block.place)):
        return False
    if block.place:
        return None if len(block.text) < SHORT or links > LINKS else True
    if len(block.text) < SHORT:
        return False if block.linked else None
    if stops >= STOPS or foreign:
        return True if len(block.text) >= LONG or stops >= STOPS else None
    return None if stops >= FEW_STOPS else False


def _inherit(blocks: list[TextBlock], alone: bool) -> None:
    """Second pass: open blocks take the label of the nearest decided one, of two as near
    a good one; ``alone`` is the label where nothing is decided."""
    nearest: list[tuple[int, bool] | None] = []
    last = None
    for i, block in enumerate(blocks):
        last = (i, block.good) if block.good is not None else last
        nearest.append(last)
    last = None
    for i in range(len(blocks) - 1, -1, -1):
        before = nearest[i]
        if blocks[i].good is not None:
            last = (i, blocks[i].good)
            continue
        near = [(abs(i - j), not good) for j, good in filter(None, (before, last))]
        nearest[i] = None
        blocks[i].good = not min(near)[1] if near else alone


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty if there is none.

    Where ``article`` or ``main`` elements hold at least as much text as the good blocks
    around them, only their blocks count, and the ends of the element stand for good ones.
    """
    blocks = text_blocks(page or "")
    stops = []
    for block in blocks:
        words = _WORD.findall(block.text.lower()) if block.place is None and len(block.text) >= SHORT else []
        stops.append(sum(word in STOP_WORDS for word in words) / max(len(words), 1))
    foreign = max(stops, default=0) < FEW_STOPS
    for block, part in zip(blocks, stops):
        block.good = _decide(block, part, foreign)
    inside = [b for b in blocks if b.place]
    around = [b for b in blocks if not b.place]
    if inside and sum(len(b.text) for b in inside) >= sum(len(b.text) for b in around if b.good):
        _inherit([b for b in inside if b.good is not False], True)
        around, kept = [], inside
    else:
        _inherit(blocks, False)
        kept = blocks
    return "\n".join(b.text for b in kept if b.good)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored. Returns one row per
    input row: ``page_id``, ``url``, ``text`` (never NULL; a NULL or empty page has an empty
    one) and ``n_chars``, its code points.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    read = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return read.mapInArrow(extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all crawled pages."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
