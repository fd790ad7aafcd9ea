"""Language identification with a bit-sliced Bloom filter of character n-grams.

The filter is a table of 64-bit words, one bit per language; every further 64
languages add a table. A lookup combines the words at an n-gram's places and so
returns all languages that have the n-gram at once. For each document the hits are counted per language and corrected for
the filter's false positives; the language with the largest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.llm.components import sized
from shelfwise.llm.textbytes import mix, release_memory, text_slices
from shelfwise.session import checkpointed

UNKNOWN = "und"
#: Most documents per language that the filter is learned from.
SAMPLE_DOCS = 1000
#: Most n-grams per language.
NGRAMS = 8000
#: N-grams from which on a text without any known one counts as foreign.
FOREIGN_NGRAMS = 20
_TABLE_BITS, _LOOKUPS = 18, 3

#: Letters (lower-cased ASCII and all bytes of non-ASCII characters); the rest is a gap.
_CODES = np.full(256, 32, dtype=np.uint32)
_CODES[97:123] = _CODES[65:91] = np.arange(97, 123)
_CODES[128:] = np.arange(128, 256)


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The four bytes from each position on, as one number; 0 where two gaps meet.

    A text ends in a gap, so no n-gram reaches into the next text.
    """
    codes = _CODES[data]
    codes = np.concatenate((codes, np.full(3, 32, dtype=np.uint32)))
    n = len(data)
    grams = codes[:n] | codes[1:n + 1] << 8 | codes[2:n + 2] << 16 | codes[3:n + 3] << 24
    gap = codes == 32
    grams[(gap[:n] | gap[2:n + 2]) & gap[1:n + 1] | gap[2:n + 2] & gap[3:n + 3]] = 0
    ends, lengths = offsets[1:], np.diff(offsets)
    last = ends[lengths >= 3] - 3
    grams[last] = np.where(gap[last + 2] | gap[last] & gap[last + 1], 0,
                           codes[last] | codes[last + 1] << 8 | codes[last + 2] << 16 | 32 << 24)
    for back in (1, 2):
        grams[ends[lengths >= back] - back] = 0
    return grams


@dataclass(frozen=True)
class LanguageFilter:
    languages: list[str]
    table: np.ndarray  # 64 languages a row

    @classmethod
    def build(cls, ngrams: dict[str, np.ndarray]) -> LanguageFilter:
        table = np.zeros((-(-len(ngrams) // 64), 1 << _TABLE_BITS), dtype=np.uint64)
        for number, grams in enumerate(ngrams.values()):
            for places in cls._places(grams):
                np.bitwise_or.at(table[number // 64], places, np.uint64(1 << number % 64))
        return cls(list(ngrams), table)

    @staticmethod
    def _places(grams: np.ndarray) -> list[np.ndarray]:
        spread = mix(grams.astype(np.uint64) + np.uint64(1))
        return [(spread >> np.uint64(i * _TABLE_BITS)) & np.uint64((1 << _TABLE_BITS) - 1) for i in range(_LOOKUPS)]

    def languages_of(self, grams: np.ndarray, row: int = 0) -> np.ndarray:
        """Bit mask of the languages, among the 64 of a table row, that have each n-gram."""
        first, *others = self._places(grams)
        masks = self.table[row][first]
        for places in others:
            masks = masks & self.table[row][places]
        return masks

    def false_positives(self) -> np.ndarray:
        """Chance per language that an n-gram it lacks is reported."""
        return np.array([(self.table[n // 64] >> np.uint64(n % 64) & np.uint64(1)).mean() ** _LOOKUPS
                         for n in range(len(self.languages))])

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Corrected share of each text's n-grams that each language has."""
        return self.counted_shares(texts)[0]

    def counted_shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`shares`, and the number of n-grams of each text."""
        wrong, out = self.false_positives(), np.zeros((len(texts), len(self.languages)))
        ngrams = np.zeros(len(texts), dtype=np.int64)
        for row, end, data, offsets in text_slices(texts):
            grams = _ngrams(data, offsets)
            there = np.flatnonzero(grams)
            first = np.searchsorted(there, offsets)
            ngrams[row:end] = np.diff(first)
            total = np.maximum(ngrams[row:end], 1)
            for number in range(len(self.languages)):
                if number % 64 == 0:
                    masks = self.languages_of(grams[there], number // 64)
                has = (masks >> np.uint64(number % 64) & np.uint64(1)).astype(np.int64)
                seen = np.concatenate(([0], np.cumsum(has)))
                out[row:end, number] = np.diff(seen[first]) / total
        return np.clip((out - wrong) / (1 - wrong), 0, 1), ngrams


def fit_language_filter(docs: DataFrame, learn: Column | None = None) -> LanguageFilter:
    """Learn which n-grams are typical of each value of ``lang``.

    Uses ``text`` and ``lang`` of at most :data:`SAMPLE_DOCS` documents per
    language, picked by a hash of ``doc_id``, among the rows where ``learn`` holds.
    An n-gram belongs to the languages in which it is more frequent than on
    average over all of them. Rows with NULL text or language are not used.
    """
    usable = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    usable = usable if learn is None else usable.where(learn)
    # Of a large language, a hash keeps about twice the sample before rows are ranked.
    sizes = usable.groupBy("lang").agg(F.count("*").alias("docs"))
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    order = W.partitionBy("lang").orderBy("place", "doc_id")
    chosen = (usable.select("doc_id", "lang", place.alias("place")).join(sized(checkpointed(sizes)), "lang")
              .where(F.col("place") * F.col("docs") < 2 * SAMPLE_DOCS + 100)
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_DOCS)
              .select("doc_id", "lang"))
    sample = usable.select("doc_id", "lang", "text").join(sized(checkpointed(chosen)), ["doc_id", "lang"], "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), dtype=object)
            for language in sorted(set(languages)):
                grams = [_ngrams(data, offsets) for _, _, data, offsets in text_slices(batch.column(1).filter(pa.array(languages == language)))]
                found, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(found)), pa.array(found.astype(np.int64)), pa.array(n)],
                                                 names=["lang", "gram", "n"])

    counts = (sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").where("gram != 0")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    best = W.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = checkpointed(counts.withColumn("place", F.row_number().over(best)).where(F.col("place") <= 4 * NGRAMS))
    sums = {r.lang: r.n for r in top.groupBy("lang").agg(F.sum("n").alias("n")).collect()}  # one row per language
    if not sums:
        return LanguageFilter.build({})
    part = F.col("n") / F.sum("n").over(W.partitionBy("lang"))
    mean = F.sum("part").over(W.partitionBy("gram")) / len(sums)
    kept = (top.withColumn("part", part).withColumn("mean", mean)
            .where(F.lit(len(sums) == 1) | (F.col("part") > F.col("mean") * (1 + 1e-9)))
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= NGRAMS)
            .select("lang", "gram").toArrow())  # NGRAMS rows per language
    names, grams = (kept.column(c).combine_chunks() for c in ("lang", "gram"))
    codes = names.dictionary_encode()
    of_name = {name: code for code, name in enumerate(codes.dictionary.to_pylist())}
    order = np.argsort(codes.indices.to_numpy(), kind="stable")
    edges = np.searchsorted(codes.indices.to_numpy()[order], np.arange(len(of_name) + 1))
    sorted_grams = grams.to_numpy()[order].astype(np.uint32)
    typical = {}
    # A text without any known n-gram gets the language with the most text.
    for language in sorted(sums, key=lambda name: (-sums[name], name)):
        code = of_name.get(language)
        typical[language] = sorted_grams[:0] if code is None else sorted_grams[edges[code]:edges[code + 1]]
    return LanguageFilter.build(typical)


def identify_languages(docs: DataFrame, model: LanguageFilter, column: str = "language") -> DataFrame:
    """``docs``, all columns kept, with a struct ``column`` (``name``, ``score``,
    ``foreign``) at the end; an own column of that name is replaced.

    A text that is NULL or has no letter is :data:`UNKNOWN` with score 0. The score
    is the winner's part of all languages' shares. Ties go to the language with more
    text. A text of at least :data:`FOREIGN_NGRAMS` n-grams that shares none with any
    language is ``foreign``: its language was never learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(column)
    schema = docs.withColumn(column, F.lit(None).cast("struct<name:string,score:double,foreign:boolean>")).schema
    at = docs.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("name", pa.string()), ("score", pa.float64()), ("foreign", pa.bool_())])
        for batch in batches:
            *columns, letters = batch.columns
            known = letters.fill_null(False).to_numpy(zero_copy_only=False)
            if shared.value.languages:
                shares, ngrams = shared.value.counted_shares(columns[at])
                best = shares.argmax(axis=1)
                score = shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-12)
                named = [shared.value.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known)]
                foreign = (ngrams >= FOREIGN_NGRAMS) & (shares.max(axis=1) == 0)
            else:
                score, named = np.zeros(batch.num_rows), [UNKNOWN] * batch.num_rows
                foreign = np.zeros(batch.num_rows, dtype=bool)
            found = pa.StructArray.from_arrays(
                [pa.array(named, pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(foreign)], fields=list(kind))
            yield pa.RecordBatch.from_arrays([*columns, found], names=schema.names)
        release_memory()

    return docs.select("*", F.col("text").rlike(r"\p{L}").alias("__letters")).mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs.select("doc_id", "text"), fit_language_filter(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"),
                        F.col("language.score").alias("score"))
