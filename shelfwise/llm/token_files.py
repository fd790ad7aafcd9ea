"""Write a corpus as packed token ids and read it back.

Documents are ordered by id across all files. A file row is one segment: the ids
of consecutive documents, Simple-8b coded, behind a header that makes the segment
readable on its own. Spark's Parquet writer stores the segments, so only complete
task output is ever visible and any file system that Spark can write works.

A segment holds, little-endian: the 8 bytes ``TOKS8B01``; as 64-bit integers the
number of documents, of leading documents without id, of token ids and of blocks;
per document its id and its number of token ids; per block its first word, and
the number of words; then the 64-bit words of :mod:`shelfwise.llm.simple8b`.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.llm import simple8b
from shelfwise.llm.textbytes import release_memory
from shelfwise.llm.tokenizing import encoder, tokenizer_file
from shelfwise.session import run_folder
from shelfwise.sources.sinks import write_version

MAGIC = b"TOKS8B01"
#: Id appended to every document.
END_ID = 2
#: Token ids in a segment, but for the last document that fits in it.
SEGMENT_IDS = 1 << 20


def pack_segment(doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of one segment. Documents without id come first."""
    words, first = simple8b.encode(ids.astype(np.uint64))
    missing = sum(d is None for d in doc_ids)
    numbers = np.array([d or 0 for d in doc_ids], dtype="<i8")
    head = np.array([len(doc_ids), missing, len(ids), len(first) - 1], dtype="<i8")
    return b"".join((MAGIC, head.tobytes(), numbers.tobytes(), lengths.astype("<i8").tobytes(),
                     first.astype("<i8").tobytes(), words.astype("<u8").tobytes()))


def unpack_segment(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """``(doc ids, number of token ids of each, all token ids)`` of a segment."""
    if data[:8] != MAGIC:
        raise ValueError("not a token segment")
    docs, missing, n, blocks = np.frombuffer(data, "<i8", 4, 8).tolist()
    numbers = np.frombuffer(data, "<i8", docs, 40)
    lengths = np.frombuffer(data, "<i8", docs, 40 + 8 * docs)
    first = np.frombuffer(data, "<i8", blocks + 1, 40 + 16 * docs)
    words = np.frombuffer(data, "<u8", offset=48 + 16 * docs + 8 * blocks)
    ids = simple8b.decode(words, first, n)
    return [None] * missing + numbers[missing:].tolist(), lengths, ids


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> str:
    """Encode ``text`` of every row and save the ids in ascending ``doc_id`` order.

    ``tokenizer`` is the content of a ``tokenizers`` file. No special tokens are
    added but ``end_id`` at the end of each document; a NULL text has only that.
    Rows that repeat a doc_id stay, next to each other; rows without one come
    first; other columns are ignored. Returns the folder of the new version.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, number = encoder(tokenizer), TaskContext.get().partitionId() << 32
        doc_ids, lengths, ids, held = [], [], [], 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([held], pa.int64()),
                 pa.array([pack_segment(doc_ids, np.concatenate(lengths), np.concatenate(ids))], pa.binary())],
                names=["segment", "n_ids", "data"])

        for batch in batches:
            numbers, row = batch.column(0).to_pylist(), 0
            for found, counts in coder.encode(batch.column(1)):
                ids.append(np.insert(found, np.cumsum(counts), end_id))
                lengths.append(counts + 1)
                doc_ids += numbers[row:row + len(counts)]
                row, held = row + len(counts), held + len(ids[-1])
                if held >= SEGMENT_IDS:
                    yield flush()
                    doc_ids, lengths, ids, held, number = [], [], [], 0, number + 1
        if doc_ids:
            yield flush()
        release_memory()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.length("text"), F.xxhash64("text"))
    return write_version(docs.sparkSession, ordered.mapInArrow(segments, "segment long, n_ids long, data binary"), path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of :func:`write_token_files`: ``doc_id``, ``start``
    (token ids before it in the whole corpus), ``n_tokens`` and ``ids_crc32``
    (unsigned CRC-32 of its ids as little-endian 32-bit integers)."""
    saved = spark.read.schema("segment long, n_ids long, data binary").parquet(folder)
    # One small row per million ids.
    before = W.orderBy("segment").rowsBetween(W.unboundedPreceding, -1)
    offsets = saved.select("segment", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("offset"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids, lengths, ids = unpack_segment(data.as_py())
                ends, plain = np.cumsum(lengths), memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(plain[4 * a:4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), number)), pa.array(doc_ids, pa.int64()), pa.array(ends - lengths),
                     pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["segment", "doc_id", "inside", "n_tokens", "ids_crc32"])

    docs = saved.select("segment", "data").mapInArrow(
        unpack, "segment long, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return docs.join(offsets, "segment").select(
        "doc_id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the corpus as token ids under the work folder and list what was saved."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return read_token_files(spark, write_token_files(docs, run_folder(spark, "token_files", data_dir), tokenizer_file()))
