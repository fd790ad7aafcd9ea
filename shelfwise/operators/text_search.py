"""Ranked text search from a saved index of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.sources.sinks import latest_version, write_version

#: Folders that the words are dealt to by hash. A search reads only those of its words.
BUCKETS = 64
#: How soon repeats of a word stop adding to a score, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Bits of a text's number that tell apart the texts of one segment. Each segment is ranked on its own.
SEGMENT_BITS = 15


def text_words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def _bucket(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word and segment of a batch of texts: the texts with it, how often it occurs there and their length."""
    for batch in batches:
        lists = batch.column("words")
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        words = lists.flatten().dictionary_encode()
        if not len(words):
            continue
        rows = np.repeat(np.arange(len(lengths)), lengths)
        found, times = np.unique(words.indices.to_numpy(zero_copy_only=False).astype(np.int64) * len(lengths) + rows, return_counts=True)
        word, row = np.divmod(found, len(lengths))
        text = batch.column("text_no").to_numpy(zero_copy_only=False)[row]
        order = np.lexsort((text, text >> SEGMENT_BITS, word))
        word, row, text, times = word[order], row[order], text[order], times[order]
        segment = text >> SEGMENT_BITS
        first = np.append(0, np.flatnonzero((np.diff(word) != 0) | (np.diff(segment) != 0)) + 1)
        ends = pa.array(np.append(first, len(word)).astype(np.int32))
        each = (text & ((1 << SEGMENT_BITS) - 1), times, lengths[row])
        yield pa.RecordBatch.from_arrays(
            [words.dictionary.take(pa.array(word[first])), pa.array(segment[first]),
             *(pa.ListArray.from_arrays(ends, pa.array(c.astype(np.int32))) for c in each)],
            names=["word", "segment", "texts", "times", "lengths"])


def build_text_index(texts: DataFrame, key: list[str], text: str, path: str) -> None:
    """Save an index of all distinct rows of ``key`` and ``text`` below ``path``.

    The texts are saved with a number each. For each word the index lists the numbers of the
    texts with it, how often it occurs there and their length, in one folder per bucket of
    words and sorted by word. Rows without a text are left out.
    """
    spark = texts.sparkSession
    # Within a segment, the order of the numbers is that of the keys.
    docs = texts.where(F.col(text).isNotNull()).select(*key, text).distinct().sortWithinPartitions(*key).withColumn(
        "text_no", F.monotonically_increasing_id())
    words = spark.read.parquet(write_version(spark, docs, f"{path}/texts", keep=2)).select("text_no", text_words(F.col(text)).alias("words"))
    lists = words.mapInArrow(_word_lists, "word string, segment long, texts array<int>, times array<int>, lengths array<int>").withColumn(
        "bucket", _bucket("word"))
    sorted_ = lists.hint("rebalance", "bucket").sortWithinPartitions("bucket", "word")
    saved = write_version(spark, sorted_, f"{path}/postings", partition_by=["bucket"], rebalance=False, keep=2)
    frequencies = spark.read.parquet(saved).groupBy("bucket", "word").agg(F.sum(F.size("texts")).alias("n_texts"))
    write_version(spark, frequencies, f"{path}/words", partition_by=["bucket"], keep=2)
    totals = words.agg(F.count("*").alias("texts"), F.avg(F.size("words")).alias("mean_length"))
    write_version(spark, totals, f"{path}/totals", one_file=True, keep=2)


def search_texts(spark: SparkSession, path: str, searches: DataFrame, key: list[str], k: int = 10) -> DataFrame:
    """The ``k`` best texts of the newest index below ``path`` for each search.

    ``searches`` has ``search_id`` and ``words``, a text. Rare words count more than frequent
    ones, and a word counts more in a short text (BM25). Scores are rounded to 6 decimals;
    ties go by ``key``. Returns ``search_id``, ``rank`` (from 1), ``key`` and ``score``.

    Each segment of texts gives its own ``k`` best, so hits are not shuffled one by one.
    """
    folders = {part: latest_version(spark, f"{path}/{part}") for part in ("texts", "postings", "words", "totals")}
    if None in folders.values():
        raise FileNotFoundError(f"no complete index under {path}")
    totals = spark.read.parquet(folders["totals"]).first()
    wanted = searches.select(F.col("search_id").cast("long"), F.explode(F.array_distinct(text_words(F.col("words")))).alias("word")).withColumn("bucket", _bucket("word"))
    buckets = [r.bucket for r in wanted.select("bucket").distinct().collect()]  # at most BUCKETS
    inside = F.col("bucket").isin(buckets)
    words = spark.read.parquet(folders["words"]).where(inside).join(wanted, ["bucket", "word"])
    weight = F.log(1 + (F.lit(totals.texts) - F.col("n_texts") + 0.5) / (F.col("n_texts") + 0.5))
    asked = words.groupBy("bucket", "word").agg(F.collect_list(F.struct("search_id", weight.alias("weight"))).alias("searches"))
    lists = spark.read.parquet(folders["postings"]).where(inside).join(asked, ["bucket", "word"]).select(
        "segment", "texts", "times", "lengths", "searches")
    mean_length = totals.mean_length or 1.0

    def best_of_segment(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits: dict[int, list[tuple[np.ndarray, np.ndarray, float]]] = {}
        for batch in batches:
            for texts, times, lengths, searches in zip(*(batch.column(c) for c in ("texts", "times", "lengths", "searches"))):
                texts, times, lengths = (c.values.to_numpy() for c in (texts, times, lengths))
                part = times * (SATURATION + 1) / (times + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths / mean_length))
                for search in searches.as_py():
                    hits.setdefault(search["search_id"], []).append((texts, part, search["weight"]))
        found = []
        for search, lists in hits.items():
            texts, at = np.unique(np.concatenate([texts for texts, _, _ in lists]), return_inverse=True)
            scores = np.round(np.bincount(at, np.concatenate([part * weight for _, part, weight in lists])), 6)
            top = np.lexsort((texts, -scores))[:k]
            found += zip([search] * len(top), ((key[0].as_py() << SEGMENT_BITS) + texts[top].astype(np.int64)).tolist(), scores[top].tolist())
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.float64()))],
                                             names=["search_id", "text_no", "score"])

    scored = lists.groupBy("segment").applyInArrow(best_of_segment, "search_id long, text_no long, score double")
    first = W.partitionBy("search_id").orderBy(F.desc("score"), *key)
    return scored.join(spark.read.parquet(folders["texts"]).select("text_no", *key), "text_no").withColumn(
        "rank", F.row_number().over(first)).where(F.col("rank") <= k).select("search_id", "rank", *key, "score")
