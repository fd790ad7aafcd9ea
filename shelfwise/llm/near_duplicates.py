"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles. Each set gets 128 minima;
groups of minima (bands) that agree make candidates, of which only the two
lowest bits per minimum are kept for a quick similarity estimate. A bitmap of
the set bounds the similarity from above. Pairs that pass both are confirmed on
their full shingle sets.

Work follows the number of texts, not of pairs. Texts with the same shingles
are one set from the start. Inside a band's bucket every set is first compared
with the bucket's smallest member; only sets that this leaves in another
component than that member are compared with the rest of the bucket. So a group
of thousands of near copies costs one comparison each, and no link between
components is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components, sized
from shelfwise.llm.textbytes import mix, shingle_sets
from shelfwise.session import checkpointed

HASHES = 128
#: Rows whose signatures are made at once.
BATCH_ROWS = 1000
#: 64-bit words of the bitmap in which each shingle sets one bit.
MAP_WORDS = 16
#: Chance that a pair exactly at the threshold shares no band.
BAND_MISS = 1e-5
#: Standard errors by which an estimate may fall short before a pair is dropped.
ESTIMATE_MARGIN = 5.5

_FACTORS = np.random.default_rng(128).integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)
_SIGNATURE = ("doc_id long, n_shingles long, set_a long, set_b long, "
              "bands array<long>, b0 long, b1 long, b2 long, b3 long, marks array<long>")
#: What a set is compared by before its shingles are read.
_SKETCH = ["n_shingles", "b0", "b1", "b2", "b3", "marks"]


def band_rows(similarity: float) -> int:
    """Minima per band: the most that keep the chance of a miss below :data:`BAND_MISS`."""
    rows = [r for r in range(1, 17) if (1 - similarity ** r) ** (HASHES // r) <= BAND_MISS]
    return max(rows, default=1)


def _minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (_FACTORS[:, None] * shingles[None, at:at + 4096]).min(axis=1), out=least)
    return least


def _signatures(docs: DataFrame, shingle_words: int, rows: int) -> DataFrame:
    places = _FACTORS[:rows]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, BATCH_ROWS) for b in batches for at in range(0, b.num_rows, BATCH_ROWS)):
            n = batch.num_rows
            least = np.zeros((n, HASHES), dtype=np.uint64)
            about = np.zeros((3, n), dtype=np.uint64)
            marks = np.zeros((n, MAP_WORDS * 64), dtype=np.uint8)
            for i, shingles in enumerate(shingle_sets(batch.column(1), shingle_words)):
                if len(shingles):
                    least[i] = _minima(shingles)
                    marks[i, shingles % np.uint64(MAP_WORDS * 64)] = 1
                    about[:, i] = len(shingles), shingles.sum(), np.bitwise_xor.reduce(mix(shingles))
            bands = least[:, :HASHES // rows * rows].reshape(n, -1, rows)
            bands = mix((bands * places).sum(axis=2) + np.arange(bands.shape[1], dtype=np.uint64))
            low = mix(least)
            planes = [np.packbits((low >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
                      for bit in (0, 1)]
            some = about[0] > 0
            ends = np.concatenate(([0], np.cumsum(np.where(some, bands.shape[1], 0)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x.view(np.int64)) for x in about),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[some].ravel().view(np.int64))),
                 *(pa.array(np.ascontiguousarray(plane[:, k])) for plane in planes for k in (0, 1)),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * MAP_WORDS),
                                          pa.array(np.packbits(marks, axis=1).view(np.int64).ravel()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "b0", "b1", "b2", "b3", "marks"])

    return docs.mapInArrow(sign, _SIGNATURE)


def estimated_similarity(x: str, y: str) -> Column:
    """Similarity of two signatures, corrected for the quarter of unequal minima
    whose two low bits agree by chance. ``x`` and ``y`` are column prefixes."""
    col = lambda side, k: F.col(f"{side}b{k}")
    unequal = sum((F.bit_count((col(x, k).bitwiseXOR(col(y, k))).bitwiseOR(col(x, k + 2).bitwiseXOR(col(y, k + 2))))
                   for k in (0, 1)), F.lit(0))
    return 1 - unequal / (HASHES * 0.75)


def most_similar(x: str, y: str, percent: int) -> Column:
    """Whether two sets can reach ``percent``. A bit that only one of the bitmaps
    has stands for at least one shingle that the other set lacks."""
    def shared(own: str, other: str) -> Column:
        only = sum((F.bit_count(F.col(f"{own}marks")[i].bitwiseAND(F.bitwise_not(F.col(f"{other}marks")[i])))
                    for i in range(MAP_WORDS)), F.lit(0))
        return F.col(f"{own}n_shingles") - only

    common = F.least(shared(x, y), shared(y, x))
    return 100 * common >= percent * (F.col(f"{x}n_shingles") + F.col(f"{y}n_shingles") - common)


def _least_estimate(similarity: float) -> float:
    agree = similarity + (1 - similarity) / 4
    return similarity - ESTIMATE_MARGIN * math.sqrt(agree * (1 - agree) / HASHES) / 0.75


def confirm(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full shingle sets reach the similarity."""
    ids = checkpointed(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = docs.join(sized(ids), "doc_id", "left_semi")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch.column(2), shingle_words),
                            shingle_sets(batch.column(3), shingle_words)):
                both = np.sort(np.concatenate((x, y)))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common) > 0)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(
        check, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose shingle sets overlap by at least ``percent``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable by links, itself included) and ``kept`` (``doc_id`` is that one). A
    text with fewer words than a shingle is one shingle; a text that is NULL or
    has no words is linked with nothing. Rows that repeat a doc_id count as one
    document and agree in ``kept``. A row without doc_id is kept and has no component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = checkpointed(_signatures(docs, shingle_words, band_rows(percent / 100)))
    same = F.struct("set_a", "set_b", "n_shingles").alias("same")
    sets = checkpointed(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min(F.struct("doc_id", "bands", *_SKETCH[1:])).alias("first"), F.count("*").alias("copies"))
        .select(same, "n_shingles", "copies", "first.*"))
    sketches = sets.select("doc_id", *_SKETCH)
    named = lambda name: [F.col(c).alias(name + c) for c in _SKETCH]
    sides = lambda name: sketches.select(F.col("doc_id").alias(name), *named(name))

    in_band = sets.select("doc_id", F.explode("bands").alias("band"))
    heads = (in_band.groupBy("band").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
             .select(F.struct("band").alias("k"), "head"))
    shared = checkpointed(in_band.select(F.struct("band").alias("k"), "band", "doc_id").join(heads, "k")
                          .select("band", "doc_id", "head"))
    likely = ((estimated_similarity("a", "b") >= _least_estimate(percent / 100))
              & most_similar("a", "b", percent))

    def estimated(pairs: DataFrame) -> DataFrame:
        return checkpointed(pairs.join(sides("a"), "a").join(sides("b"), "b").where(likely).select("a", "b"))

    tried = estimated(shared.where("doc_id != head").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct())
    links = checkpointed(confirm(tried, docs, shingle_words, percent))
    found = checkpointed(connected_components(links))

    # What is left: sets that share a bucket with its head but not its component.
    label = lambda name, to: found.select(F.col("node").alias(name), F.col("component").alias(to))
    placed = (shared.join(label("doc_id", "own"), "doc_id", "left").join(label("head", "main"), "head", "left")
              .select("band", "doc_id", "head", F.coalesce("own", "doc_id").alias("own"),
                      F.coalesce("main", "head").alias("main")).join(sketches, "doc_id"))
    side = lambda rows, name: rows.select(
        F.struct("band").alias("k"), F.col("doc_id").alias(name), F.col("own").alias(f"own_{name}"),
        F.col("head").alias(f"head_{name}"), F.col("main").alias(f"main_{name}"),
        *named(name))
    placed = checkpointed(placed)
    apart = side(placed.where("own != main"), "a")
    rest = (apart.join(side(placed.where("doc_id != head"), "b"), "k")
            .where((F.col("own_a") != F.col("own_b")) & likely
                   & ((F.col("own_b") == F.col("main_b")) | (F.col("a") < F.col("b"))))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    rest = checkpointed(rest)
    if not rest.isEmpty():
        found = checkpointed(connected_components(links.unionAll(confirm(rest, docs, shingle_words, percent))))

    copies = sets.where("copies > 1").select("same", F.col("doc_id").alias("first_copy"))
    member = F.coalesce("first_copy", "doc_id")
    return (signed.select("doc_id", "n_shingles", same).join(copies, "same", "left").withColumn("node", member)
            .join(found, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs``, all columns kept, with one document left of each group.

    Exact repeats of a row's doc_id and text are reduced to one row as well.
    """
    groups = near_duplicates(docs, shingle_words, percent)
    seen = checkpointed(groups.where("doc_id IS NOT NULL").groupBy("doc_id")
                        .agg(F.min("kept").alias("kept"), F.count("*").alias("n")).where("NOT kept OR n > 1"))
    gone, repeated = (seen.where(c).select("doc_id") for c in ("NOT kept", "kept AND n > 1"))
    left = docs.join(sized(gone), "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return left
    again = sized(repeated)
    return left.join(again, "doc_id", "left_anti").select(docs.columns).unionAll(
        left.join(again, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), 3, 85)
