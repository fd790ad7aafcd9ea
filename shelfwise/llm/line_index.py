"""Remove lines that other documents already hold, reversibly.

A :class:`LineIndex` stores which documents hold which lines. Its exact tables
are the truth: one row per line and document, and per line the number of
documents and the smallest of them. In front of them stand cuckoo filters, one
per shard of each added batch, which tell for most new lines that no stored table
has to be read. Deleting documents lowers the counts, takes lines that nobody
holds any more out of the filters, and hands shared lines to the next document.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import checkpointed, work_root
from shelfwise.sources.sinks import latest_version, write_version

#: Shortest line, in characters, that can be a repeat.
MIN_CHARACTERS = 10
#: Lines per filter, about.
SHARD_LINES = 10_000
_SPACE = b" \t\n\x0b\x0c\r"
_SLOTS, _MOVES = 4, 500
_LINE = ["a", "b"]
_TABLES = {"holders": "doc_id long, a long, b long, batch string",
           "counts": "a long, b long, batch string, n_docs long, first_doc long",
           "filters": "batch string, shards long, shard long, filter binary"}
#: Parts in which the job adds a corpus.
BATCHES = 3


class CuckooFilter:
    """Set of 64-bit hashes that supports deletion. ``table`` holds 16-bit
    fingerprints, four per bucket; 0 marks a free slot."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def build(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter of these hashes; it doubles until all of them fit."""
        buckets = 1 << max(1, int(len(hashes) / (0.8 * _SLOTS))).bit_length()
        while True:
            made = cls(np.zeros((buckets, _SLOTS), dtype=np.uint16))
            if all(map(made.add, hashes.tolist())):
                return made
            buckets *= 2

    def _homes(self, value: int) -> tuple[int, int, int]:
        mark = (value & 0xFFFF) or 1
        first = (value >> 16 & 0xFFFFFFFF) % len(self.table)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 >> 7) % len(self.table)

    def add(self, value: int) -> bool:
        """False if no room was found; the filter must then be rebuilt."""
        mark, bucket, other = self._homes(value & (1 << 64) - 1)
        for move in range(_MOVES):
            for home in (bucket, other):
                row = self.table[home]
                for slot in range(_SLOTS):
                    if not row[slot]:
                        row[slot] = mark
                        return True
            slot = (mark + move) % _SLOTS
            mark, self.table[other, slot] = int(self.table[other, slot]), mark
            bucket, other = other, self._other(other, mark)
        return False

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be in the set; never False for one that is."""
        value = hashes.view(np.uint64)
        mark = np.maximum(value & np.uint64(0xFFFF), np.uint64(1))
        first = (value >> np.uint64(16) & np.uint64(0xFFFFFFFF)) % np.uint64(len(self.table))
        other = first ^ (mark * np.uint64(0x5BD1E995) >> np.uint64(7)) % np.uint64(len(self.table))
        mark = mark.astype(np.uint16)[:, None]
        return ((self.table[first] == mark) | (self.table[other] == mark)).any(axis=1)

    def remove(self, value: int) -> None:
        """Take out a hash that was added."""
        mark, *homes = self._homes(value & (1 << 64) - 1)
        for home in homes:
            at = np.flatnonzero(self.table[home] == mark)
            if len(at):
                self.table[home, at[0]] = 0
                return


def _key(line: bytes) -> bytes | None:
    """128-bit digest of a line without outer white space and ASCII case, or
    None for a line too short to count as a repeat."""
    line = line.strip(_SPACE).lower()
    if len(line) < MIN_CHARACTERS or len(line) < 4 * MIN_CHARACTERS and len(line.decode("utf-8")) < MIN_CHARACTERS:
        return None
    return blake2b(line, digest_size=16).digest()


def _holders(docs: DataFrame) -> DataFrame:
    """One row for each line and document that holds it."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = [], []
            for text in batch.column(1):
                own = {_key(line) for line in (text.as_py() or "").encode("utf-8").split(b"\n")} - {None}
                keys += own
                counts.append(len(own))
            halves = np.frombuffer(b"".join(keys), dtype=np.int64).reshape(-1, 2)
            doc_ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64), counts)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc_ids, *halves.T.copy())], names=["doc_id", *_LINE])

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    return named.mapInArrow(lines, "doc_id long, a long, b long").distinct()


class LineIndex:
    """Lines of the documents added so far, kept in ``folder`` on a shared store.

    The tables consist of parts, one for each batch added. A small state names the parts
    that count, so a change that breaks off leaves the index as it was. One writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _parts(self) -> dict[str, list[str]]:
        """Folders that make up each table now."""
        state = latest_version(self.spark, f"{self.folder}/state")
        return self.spark.read.parquet(state).first().asDict() if state else {name: [] for name in _TABLES}

    def _read(self, name: str) -> DataFrame:
        paths = self._parts()[name]
        return self.spark.read.schema(_TABLES[name]).parquet(*paths) if paths else self.spark.createDataFrame([], _TABLES[name])

    def holders(self) -> DataFrame:
        """``doc_id``, line (``a``, ``b``) and the ``batch`` whose filters hold the line."""
        return self._read("holders")

    def counts(self) -> DataFrame:
        """Per line its ``batch``, ``n_docs`` and the smallest ``doc_id`` that holds it."""
        return self._read("counts").groupBy(*_LINE).agg(
            F.min("batch").alias("batch"), F.sum("n_docs").alias("n_docs"), F.min("first_doc").alias("first_doc"))

    def filters(self) -> DataFrame:
        return self._read("filters")

    def _save(self, holders: DataFrame, filters: DataFrame, before: dict[str, list[str]]) -> None:
        """Write new parts of the tables, then the one-row state that joins them to those ``before``."""
        write = lambda name, rows: write_version(self.spark, rows, f"{self.folder}/{name}")
        held = write("holders", holders.select("doc_id", *_LINE, "batch"))
        counts = self.spark.read.parquet(held).groupBy(*_LINE).agg(
            F.min("batch").alias("batch"), F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"))
        made = {"holders": held, "counts": write("counts", counts), "filters": write("filters", filters)}
        state = [tuple([*before[name], made[name]] for name in _TABLES)]
        write_version(self.spark, self.spark.createDataFrame(state, ", ".join(f"{name} array<string>" for name in _TABLES)),
                      f"{self.folder}/state", one_file=True)

    def _maybe_stored(self, lines: DataFrame, groups: int) -> DataFrame:
        """Those ``lines`` that some filter reports.

        Lines are dealt into ``groups`` once, and each filter is sent to the groups whose
        lines it may hold. Both numbers are powers of two, so either the groups of a filter or
        the filters of a group follow from its number.
        """
        if not self._parts()["filters"]:
            return lines.limit(0)
        own = F.when(F.col("shards") < groups, F.expr(f"sequence(shard, {groups - 1}L, shards)")).otherwise(F.array(F.col("shard") % groups))

        def probe(lines: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            a, b, found = lines["a"].to_numpy(), lines["b"].to_numpy(), np.zeros(len(lines), dtype=bool)
            for shards, shard, data in zip(filters["shards"], filters["shard"], filters["filter"]):
                at = np.flatnonzero(~found & (a % shards == shard))
                found[at] = CuckooFilter(np.frombuffer(data, dtype=np.uint16).reshape(-1, _SLOTS)).holds(b[at])
            return lines.loc[found, _LINE]

        filters = self.filters().select("shards", "shard", "filter", F.explode(own).alias("group"))
        return (lines.select(*_LINE, F.pmod("a", F.lit(groups)).alias("group")).groupBy("group")
                .cogroup(filters.groupBy("group")).applyInPandas(probe, "a long, b long"))

    def add(self, docs: DataFrame) -> None:
        """Add documents whose ids are not in the index yet. What is stored stays as it is;
        the exact tables are read only for lines that a filter reports."""
        batch, before = uuid.uuid4().hex, self._parts()
        fresh = checkpointed(_holders(docs))
        lines = checkpointed(fresh.select(*_LINE).distinct())
        shards = 1 << (max(1, -(-lines.count() // SHARD_LINES)) - 1).bit_length()
        known = checkpointed(self._read("counts").select(*_LINE, "batch").join(self._maybe_stored(lines, shards), _LINE).distinct())
        new = lines.join(known, _LINE, "left_anti")

        def build(lines: pd.DataFrame) -> pd.DataFrame:
            made = CuckooFilter.build(np.sort(lines["b"].to_numpy()))
            return pd.DataFrame({"batch": [batch], "shards": [shards], "shard": [int(lines["a"].iloc[0]) % shards],
                                 "filter": [made.table.tobytes()]})

        filters = new.groupBy(F.pmod("a", F.lit(shards))).applyInPandas(build, _TABLES["filters"])
        held = fresh.join(known, _LINE, "left").withColumn("batch", F.coalesce("batch", F.lit(batch)))
        self._save(held, filters, before)

    def delete(self, doc_ids: DataFrame) -> None:
        """Forget the documents named in the first column of ``doc_ids``. Writes all tables
        anew, each in one part."""
        gone = doc_ids.select(F.col(doc_ids.columns[0]).cast("long").alias("doc_id")).distinct()
        left = checkpointed(self.holders().join(gone, "doc_id", "left_anti"))
        free = self.counts().join(left, _LINE, "left_anti")
        sizes = self.filters().select("batch", "shards", "shard")

        def thin(filters: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
            if lines.empty or filters.empty:
                return filters
            made = CuckooFilter(np.frombuffer(filters["filter"].iloc[0], dtype=np.uint16).reshape(-1, _SLOTS).copy())
            for value in lines["b"].tolist():
                made.remove(value)
            return filters.assign(filter=[made.table.tobytes()])

        placed = free.join(sizes.select("batch", "shards").distinct(), "batch").select(
            "batch", F.pmod("a", "shards").alias("shard"), "b")
        filters = (self.filters().groupBy("batch", "shard").cogroup(placed.groupBy("batch", "shard"))
                   .applyInPandas(thin, _TABLES["filters"]))
        self._save(left, filters, {name: [] for name in _TABLES})

    def clean(self, docs: DataFrame) -> DataFrame:
        """Documents of the index without the lines that a smaller doc_id holds.

        Reads ``doc_id`` and ``text``; other columns are ignored. Returns
        ``doc_id``, ``text`` (the lines that stay, joined by line breaks),
        ``n_lines`` and ``n_dropped``. A line of fewer than
        :data:`MIN_CHARACTERS` characters, without outer white space, always
        stays. A NULL text is one empty line. Rows without doc_id lose nothing,
        and rows that repeat one count as one document.
        """
        shared = self.counts().where("n_docs > 1").select(F.struct(*_LINE).alias("k"), "first_doc")
        drops = (self.holders().select("doc_id", F.struct(*_LINE).alias("k")).join(shared, "k")
                 .where("doc_id != first_doc").groupBy("doc_id").agg(F.collect_list("k").alias("drops")))

        def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, totals, dropped = [], [], []
                for text, drop in zip(batch.column(1), batch.column(2)):
                    lines = (text.as_py() or "").encode("utf-8").split(b"\n")
                    gone = {np.array([k["a"], k["b"]], dtype=np.int64).tobytes() for k in drop.as_py() or ()}
                    left = [line for line in lines if _key(line) not in gone] if gone else lines
                    texts.append(b"\n".join(left).decode("utf-8"))
                    totals.append(len(lines))
                    dropped.append(len(lines) - len(left))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())],
                    names=["doc_id", "text", "n_lines", "n_dropped"])

        rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        return rows.join(drops, "doc_id", "left").select("doc_id", "text", "drops").mapInArrow(
            rebuild, "doc_id long, text string, n_lines long, n_dropped long")


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus without the lines that an earlier one holds. Documents
    arrive in batches, as they do in a growing corpus; the result does not depend on them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    index = LineIndex(spark, f"{work_root(spark)}/line_index/{uuid.uuid4().hex}")
    for batch in range(BATCHES):
        index.add(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)) == batch))
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
