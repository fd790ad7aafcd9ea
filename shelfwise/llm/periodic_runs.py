"""Find stretches of words that repeat with a fixed period, and collapse them.

"a b c a b c a b c a b c" is a run of period 3. Crawled texts hold them where a
template or a generator got stuck. A run of n words and period q is the same thing
as a maximal pair: two equal stretches of n - q words, q apart, whose neighbours on
both sides differ. Such pairs are read off the tree of common prefixes (LCP
intervals) of a text's suffixes, from the bottom up. Each node lists its positions
with the classes of their left words; where two lists meet, positions of different
classes whose distance is short enough are a run, which needs no extension.

Only parts of a text where words recur close enough for a run enter the tree. A
vectorised pass over all texts finds them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.textbytes import NOT_SPACE, find_words, text_slices, windows


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all suffixes in order, by doubling the compared prefix,
    and the rank of each suffix. Words are compared by their numbers."""
    rank, n, width = np.unique(words, return_inverse=True)[1].astype(np.int64), len(words), 1
    while True:
        later = np.zeros(n, dtype=np.int64)
        later[:max(n - width, 0)] = rank[width:] + 1
        key = rank * (n + 1) + later
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate(([0], (np.diff(key[order]) != 0).cumsum()))
        rank = np.empty(n, dtype=np.int64)
        rank[order] = fresh
        if fresh[-1] == n - 1:
            return order, rank
        width *= 2


def common_prefixes(words: list[int], order: list[int], rank: list[int]) -> list[int]:
    """Words that each suffix shares with the one before it in order."""
    n, shared, out = len(words), 0, [0] * len(words)
    for i, place in enumerate(rank):
        if not place:
            shared = 0
            continue
        j = order[place - 1]
        end = n - max(i, j)
        while shared < end and words[i + shared] == words[j + shared]:
            shared += 1
        out[place] = shared
        shared -= shared > 0
    return out


def maximal_pairs(words: np.ndarray, left: int, repeats: int, min_words: int, least: int) -> dict[tuple[int, int], int]:
    """``{(start, length): period}`` of all runs in ``words``; ``left`` is the number of the word before them.

    ``least`` is the shortest common prefix that any run can have.
    """
    order, rank = suffix_order(words)
    text, order = words.tolist(), order.tolist()
    prefixes = common_prefixes(text, order, rank.tolist()) + [0]
    runs: dict[tuple[int, int], int] = {}

    def join(a: list[int], b: list[int], shared: int) -> list[int]:
        """Both lists as one. A run's two positions follow each other in its node,
        so the neighbours in the longer list are the only partners to look at."""
        small, large = (a, b) if len(a) < len(b) else (b, a)
        for x in small:
            k = bisect_left(large, x)
            for y in large[max(k - 1, 0):k + 1]:
                start, period = min(x, y), abs(x - y)
                if (repeats - 1) * period <= shared and shared + period >= min_words and (
                        (text[x - 1] if x else left) != (text[y - 1] if y else left)):
                    key = (start, shared + period)
                    runs[key] = min(period, runs.get(key, period))
        if len(small) > 8:
            return sorted(large + small)
        for x in small:
            insort(large, x)
        return large

    # Open nodes from the root down: shared words, and the positions found so far.
    path: list[tuple[int, list[int]]] = []
    for place, position in enumerate(order):
        node, after = [position], prefixes[place + 1]
        while path and path[-1][0] > after:
            shared, positions = path.pop()
            node = join(positions, node, shared)
        if after < least:
            continue
        if path and path[-1][0] == after:
            node = join(path.pop()[1], node, after)
        path.append((after, node))
    return runs


def _stretches(words: np.ndarray, first: np.ndarray, least: int, repeats: int) -> Iterator[tuple[int, int, int, int]]:
    """``(text, start, end of starts, end)`` of all stretches of word numbers that can hold a run.

    Inside a run every window of ``least`` words recurs one period later, but for the last
    period. So a run starts in a block of recurring windows, and some window in it recurs
    within the longest period that the block has room for.
    """
    hashes = windows(words, least)
    text = np.searchsorted(first, np.arange(len(hashes)), side="right") - 1
    whole = np.arange(len(hashes)) + least <= first[text + 1]
    at = np.flatnonzero(whole)
    if not len(at):
        return
    order = at[np.lexsort((hashes[at], text[at]))]
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    distance = np.zeros(len(hashes) + 1, dtype=np.int64)  # to the next equal window, 0 if there is none
    distance[order[:-1][same]] = np.diff(order)[same]
    recurs = np.flatnonzero(distance)
    if not len(recurs):
        return
    breaks = np.flatnonzero((np.diff(recurs) != 1) | (np.diff(text[recurs]) != 0)) + 1
    begins = np.concatenate(([0], breaks))
    sizes = np.diff(np.concatenate((begins, [len(recurs)])))
    longest = (sizes + least - 1) // (repeats - 1)
    fits = np.minimum.reduceat(distance[recurs], begins) <= longest
    for start, size, period in zip(recurs[begins[fits]].tolist(), sizes[fits].tolist(), longest[fits].tolist()):
        own = int(text[start])
        yield own, start, start + size, min(start + size + least + period, int(first[own + 1]))


def runs_of(texts: pa.Array, repeats: int = 4, min_words: int = 6) -> Iterator[list[tuple[int, int, int]]]:
    """For each text its runs ``(start, length, period)``, by start and period."""
    least = min(max((repeats - 1) * q, min_words - q) for q in range(1, min_words + 1))
    for row, end, data, offsets in text_slices(texts):
        words, _, _, first = find_words(data, offsets, NOT_SPACE, lower=False)
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(end - row)]
        for text, start, starts_end, stop in _stretches(words, first, least, repeats):
            numbers = np.unique(words[start - (start > first[text]):stop], return_inverse=True)[1]
            left, numbers = (int(numbers[0]), numbers[1:]) if start > first[text] else (-1, numbers)
            offset = start - int(first[text])
            found[text] += [(offset + s, length, period) for (s, length), period in
                            maximal_pairs(numbers, left, repeats, min_words, least).items() if s < starts_end - start]
        yield from (sorted(runs, key=lambda run: (run[0], run[2])) for runs in found)


def collapse(text: str | None, runs: list[tuple[int, int, int]]) -> str:
    """The words of ``text``, joined by single spaces, with one period of each run."""
    words = (text or "").encode().split()
    if runs:
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = list(compress(words, (edges.cumsum() == 0).tolist()))
    return b" ".join(words).decode()


def periodic_runs(docs: DataFrame, repeats: int = 4, min_words: int = 6) -> DataFrame:
    """Runs of every text, and the text with each run collapsed to its first period.

    A run is a longest stretch of at least ``min_words`` words that repeats its
    smallest period at least ``repeats`` times (3 or more). Words end at ASCII white
    space and are compared as they are written.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``runs`` (``start``, ``length`` and ``period`` in words, by
    start) and ``collapsed``. A NULL or empty text has no runs and collapses to an
    empty one. Each text is worked on by one task.
    """
    if repeats < 3:
        raise ValueError("repeats must be at least 3")
    schema = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Slices keep the collapsed texts of a large batch out of memory.
            for row, end, _, _ in text_slices(batch.column(1), 1 << 22):
                ids, texts = batch.column(0).slice(row, end - row), batch.column(1).slice(row, end - row)
                found = list(runs_of(texts, repeats, min_words))
                flat = [r for runs in found for r in runs]
                columns = np.array(flat, dtype=np.int64).reshape(-1, 3)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum([len(r) for r in found]))).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(c) for c in columns.T], fields=list(run)))
                collapsed = [collapse(text.as_py(), runs) for text, runs in zip(texts, found)]
                yield pa.RecordBatch.from_arrays([ids, lists, pa.array(collapsed, pa.string())],
                                                 names=["doc_id", "runs", "collapsed"])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(search, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """One line per document about its runs: how many, the one that repeats most (ties:
    the first, then the shorter period), and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    # Quotients of whole numbers below 2^26 are equal only if the fractions are.
    most = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(F.lit(1000) * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
