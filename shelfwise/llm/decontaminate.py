"""Find and remove benchmark passages in training documents.

The benchmark items are cut into windows of ten consecutive normalised words
(an item with fewer words is one window). Their hashes are broadcast, every
document's word windows are looked up in them in one scan without a shuffle,
and each hit is verified word by word. A benchmark above
:data:`PART_BYTES` is split by item into parts below that size, and the
documents are scanned once for each part.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.textbytes import ALPHANUMERIC, LOWER, find_words, release_memory, text_slices, windows
from shelfwise.session import checkpointed

WINDOW_WORDS = 10
#: Most benchmark text, in bytes, that is broadcast at once. Its index takes about eight
#: times as much memory in each Python worker, and three times that where it is built.
PART_BYTES = 16 << 20

_REPORT = "doc_id long, text_hash long, n_words long, spans array<struct<start:int,stop:int>>, items array<string>"


@dataclass
class _Size:
    """The benchmark windows of one length, sorted by hash."""

    hashes: np.ndarray
    at: np.ndarray  # number of the first word of one occurrence of each
    edges: np.ndarray  # the items of window i are owners[edges[i]:edges[i + 1]]
    owners: np.ndarray
    maybe: np.ndarray
    shift: np.uint64


@dataclass
class _Index:
    """All benchmark windows and the text that they are compared with, in flat arrays."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: list[str | None]
    sizes: dict[int, _Size]

    def plain(self, size: _Size, window: int, length: int) -> bytes:
        return _plain(self.text, self.starts, self.ends, int(size.at[window]), length)

    def named(self, size: _Size, window: int) -> list[str]:
        owners = size.owners[size.edges[window]:size.edges[window + 1]].tolist()
        return [self.items[i] for i in owners if self.items[i] is not None]


def _window_index(items: list[tuple[str | None, str]], size: int) -> _Index:
    """Hash index of the benchmark windows: all of ``size`` words, and whole shorter items."""
    texts, n_text, n_words = pa.array([text for _, text in items], pa.string()), 0, 0
    parts: list[tuple] = []
    found: dict[int, list[tuple]] = defaultdict(list)
    for row, _, data, offsets in text_slices(texts):
        words, starts, ends, first = find_words(data, offsets, ALPHANUMERIC)
        counts = np.diff(first)
        for length in np.unique(np.minimum(counts, size)).tolist():
            if length:
                chosen = np.flatnonzero(counts >= size if length == size else counts == length)
                times = counts[chosen] - length + 1
                owner = np.repeat(chosen, times)
                at = np.repeat(first[chosen] - np.cumsum(times) + times, times) + np.arange(times.sum())
                found[length].append((windows(words, length)[at], (at + n_words).astype(np.int32), (owner + row).astype(np.int32)))
        parts.append((LOWER[data], (starts + n_text).astype(np.int32), (ends + n_text).astype(np.int32)))
        n_text, n_words = n_text + len(data), n_words + len(words)
    sizes = {}
    for length, of in found.items():
        hashes, at, owner = map(np.concatenate, zip(*of))
        order = np.lexsort((owner, hashes))
        hashes, at, owner = hashes[order], at[order], owner[order]
        fresh = np.concatenate(([True], (np.diff(hashes) != 0) | (np.diff(owner) != 0)))
        hashes, at, owner = hashes[fresh], at[fresh], owner[fresh]
        begins = np.flatnonzero(np.concatenate(([True], np.diff(hashes) != 0)))
        bits = min(25, max(16, len(begins).bit_length() + 4))
        maybe = np.zeros(1 << bits, dtype=bool)
        maybe[hashes >> np.uint64(64 - bits)] = True
        sizes[length] = _Size(hashes[begins], at[begins], np.append(begins, len(owner)).astype(np.int32), owner, maybe, np.uint64(64 - bits))
    text, starts, ends = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, np.uint8), np.zeros(0, np.int32), np.zeros(0, np.int32))
    return _Index(text, starts, ends, [item for item, _ in items], sizes)


def _plain(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: int, length: int) -> bytes:
    return b" ".join(codes[starts[i]:ends[i]].tobytes() for i in range(at, at + length))


def _scan(texts: pa.Array, index: _Index) -> Iterator[tuple]:
    """Per run of texts: first row, end row, bytes, offsets, word starts and ends,
    first word of each text, whether each word is hit, and the items by row."""
    for row, end, data, offsets in text_slices(texts):
        words, starts, ends, first = find_words(data, offsets, ALPHANUMERIC)
        change = np.zeros(len(words) + 1, dtype=np.int64)
        items: dict[int, set] = defaultdict(set)
        codes = None
        for length, known in index.sizes.items():
            hashes = windows(words, length)
            at = np.flatnonzero(known.maybe[hashes >> known.shift])
            if not len(at):
                continue
            place = np.minimum(np.searchsorted(known.hashes, hashes[at]), len(known.hashes) - 1)
            text = np.searchsorted(first, at, "right") - 1
            sure = (known.hashes[place] == hashes[at]) & (at + length <= first[text + 1])
            for i, p, t in zip(at[sure].tolist(), place[sure].tolist(), text[sure].tolist()):
                codes = LOWER[data] if codes is None else codes
                if _plain(codes, starts, ends, i, length) == index.plain(known, p, length):
                    change[i] += 1
                    change[i + length] -= 1
                    items[row + t].update(index.named(known, p))
        yield row, end, data, offsets, starts, ends, first, np.cumsum(change[:-1]) > 0, items


def _runs(hit: np.ndarray) -> np.ndarray:
    """``[start, stop)`` of every run of True."""
    return np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0])))).reshape(-1, 2)


def _parts(benchmark: DataFrame, size: int, part_bytes: int):
    """Broadcast window indexes that together cover the benchmark, one at a time."""
    context = benchmark.sparkSession.sparkContext
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    n = -(-total // part_bytes) or 1
    for part in range(n):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == part) if n > 1 else items
        yield context.broadcast(_window_index([tuple(r) for r in rows.collect()], size))


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per document with the benchmark words found in it.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of
    ``benchmark``; other columns are ignored. Words are runs of ASCII letters
    (lower-cased), digits and non-ASCII characters. Returns ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any occurring window), ``items`` (ids
    of the items found, sorted as strings) and ``spans`` (word positions
    ``[start, stop)``). A NULL or empty text has no words and no hits. Items
    without text are skipped; hits of an item without id count but name no item.
    Repeated rows each give their own row.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found, parts = None, 0
    for index in _parts(benchmark, window_words, part_bytes):
        def report(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_words, spans, items = [], [], []
                for row, end, _, _, _, _, first, hit, named in _scan(batch.column(1), index.value):
                    n_words += np.diff(first).tolist()
                    some = np.concatenate(([0], np.cumsum(hit)))
                    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                        spans.append([{"start": x, "stop": y} for x, y in _runs(hit[a:b]).tolist()]
                                     if some[b] > some[a] else [])
                        items.append(sorted(named.get(row + i, ())))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array(n_words, pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                     pa.array(items, pa.list_(pa.string()))],
                    names=["doc_id", "text_hash", "n_words", "spans", "items"])

        rows = docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(report, _REPORT)
        found, parts = rows if found is None else found.unionAll(rows), parts + 1
    if parts > 1:
        # Every part reports every row once; copies of a row are told apart by number.
        copies = (F.count("*") / parts).cast("int")
        found = (found.groupBy("doc_id", "text_hash", "n_words")
                 .agg(F.flatten(F.collect_list("spans")).alias("spans"),
                      F.flatten(F.collect_list("items")).alias("items"), copies.alias("copies"))
                 .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach")),
        lambda seen, s: F.struct(
            (seen["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], seen["reach"]))).alias("n"),
            F.greatest(seen["reach"], s["stop"]).alias("reach")),
        lambda seen: seen["n"])
    return found.select("doc_id", "n_words", covered.alias("n_hit"),
                        F.array_sort(F.array_distinct("items")).alias("items"), "spans")


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents",
                  window_words: int = WINDOW_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs``, all columns kept, without the benchmark passages.

    ``remove="documents"`` drops every document that holds a benchmark window;
    ``remove="spans"`` keeps them and cuts the hit words, from the first byte of
    a run of hit words to its last, out of ``text``. NULL and empty texts stay.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    schema, at = docs.schema, docs.columns.index("text")
    for part, index in enumerate(_parts(benchmark, window_words, part_bytes)):
        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep, texts = np.ones(batch.num_rows, dtype=bool), {}
                for row, _, data, offsets, starts, ends, first, hit, _ in _scan(batch.column(at), index.value):
                    some = np.concatenate(([0], np.cumsum(hit)))
                    for i in np.flatnonzero(some[first[1:]] > some[first[:-1]]).tolist():
                        keep[row + i] = False
                        if remove == "spans":
                            cuts = _runs(hit[first[i]:first[i + 1]]) + first[i]
                            edges = [offsets[i], *np.stack((starts[cuts[:, 0]], ends[cuts[:, 1] - 1]), 1).ravel(),
                                     offsets[i + 1]]
                            texts[row + i] = b"".join(
                                data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode("utf-8")
                if remove == "documents":
                    batch = batch.filter(pa.array(keep))
                elif texts:
                    whole = batch.column(at).to_pylist()
                    for i, text in texts.items():
                        whole[i] = text
                    batch = batch.set_column(at, batch.schema.field(at), pa.array(whole, batch.schema.field(at).type))
                yield batch
            release_memory()

        docs = (checkpointed(docs) if part else docs).mapInArrow(clean, schema)
    return docs


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document of the corpus.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``
    (SHA-256 of the comma-joined item ids) and ``contaminated``.
    """
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
