"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over all words of the labelled examples, weighted by how
well each word tells toxic texts from clean ones. The labelled examples lie in a block-max inverted index: per
word, the best weight in each block of examples bounds what the block can reach, so
a search reads only blocks that can still hold one of the nearest. The commonest words
occur in most blocks and rule out none; their weights lie in a matrix, which is
multiplied with many texts at once. The neighbours vote by cosine; they are also the
evidence for a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.textbytes import ALPHANUMERIC, find_words, text_slices
from shelfwise.session import checkpointed

#: Most labelled examples of each class that are learned from.
SAMPLE_DOCS = 3000
NEIGHBOURS = 15
#: Examples in a block, and the blocks that a search reads before it rules out others.
BLOCK, FIRST_BLOCKS = 128, 2
#: Words whose weights are kept for every example, and the texts scored at once.
COMMON_WORDS, TEXTS = 512, 128
#: Weight of the overall rate among the votes.
PRIOR_VOTES = 0.5
_REMEMBERED = 50_000


def _ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``start`` to ``end``, one range after the other, and the ranges' lengths."""
    lengths = end - start
    return np.repeat(start - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum()), lengths


def word_weights(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Weights of words found in so many toxic and clean texts: rarity times separation.

    Separation is the difference between the shares of both classes in standard
    errors, squared for words of toxic texts, so that kind words around it do not
    hide abuse. Only a word equally common in both classes weighs nothing.
    """
    pooled = (toxic + clean) / (n_toxic + n_clean)
    z = (toxic / n_toxic - clean / n_clean) / np.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_clean) + 1e-12)
    return (1 + np.log((n_toxic + n_clean + 1) / (toxic + clean + 1))) * np.where(z > 0, z * z, -z)


@dataclass
class NearestExamples:
    """Exact cosine search over labelled TF-IDF vectors, and votes from its results."""

    words: np.ndarray  # sorted hashes of the vocabulary
    weights: np.ndarray
    doc_ids: np.ndarray
    votes: np.ndarray  # each example stands for so many labelled texts
    toxic: np.ndarray
    plain_rate: float  # share of toxic texts among those without any word of the vocabulary
    rate: float
    common: np.ndarray = None  # weights by common word and example
    common_row: np.ndarray = None  # each word's row there, -1 for other words
    # Postings of the other words, by word and example; an entry is a word's postings in one block.
    example: np.ndarray = None
    weight: np.ndarray = None
    entry_start: np.ndarray = None
    entry_block: np.ndarray = None
    entry_best: np.ndarray = None
    word_start: np.ndarray = None  # first entry of each word
    seen: dict = field(default_factory=dict)

    def vector(self, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.weights[places]
        return weights / np.sqrt((weights * weights).sum())

    def index(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Store the examples' ``(word places, counts)`` in blocks."""
        if not vectors:
            return
        example = np.repeat(np.arange(len(vectors)), [len(places) for places, _ in vectors])
        word = np.concatenate([places for places, _ in vectors])
        weight = np.concatenate([self.vector(*x) for x in vectors])
        common = np.argsort(-np.bincount(word, minlength=len(self.words)), kind="stable")[:COMMON_WORDS]
        self.common_row = np.full(len(self.words), -1)
        self.common_row[common] = np.arange(len(common))
        self.common = np.zeros((len(common), len(vectors)))
        row = self.common_row[word]
        self.common[row[row >= 0], example[row >= 0]] = weight[row >= 0]

        order = np.lexsort((example, word))
        order = order[row[order] < 0]
        self.example, self.weight, word = example[order], weight[order], word[order]
        block = self.example // BLOCK
        first = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (block[1:] != block[:-1]))[:len(word)])
        self.entry_start = np.append(first, len(word))
        self.entry_block = block[first]
        self.entry_best = np.maximum.reduceat(self.weight, first) if len(first) else self.weight
        self.word_start = np.searchsorted(word[first], np.arange(len(self.words) + 1))

    def common_cosines(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What the common words add to the cosine of every text and example."""
        weights = np.zeros((len(texts), len(self.common)))
        for own, (places, counts) in zip(weights, texts):
            row = self.common_row[places]
            own[row[row >= 0]] = self.vector(places, counts)[row >= 0]
        return weights @ self.common

    def nearest(self, places: np.ndarray, counts: np.ndarray, scores: np.ndarray, k: int = NEIGHBOURS
                ) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the highest cosine above 0, and their cosines.
        ``scores`` has the text's :meth:`common_cosines`."""
        rare = self.common_row[places] < 0
        entries, lengths = _ranges(self.word_start[places[rare]], self.word_start[places[rare] + 1])
        query, block = np.repeat(self.vector(places, counts)[rare], lengths), self.entry_block[entries]
        bound = np.maximum.reduceat(scores, np.arange(0, len(scores), BLOCK))
        bound += np.bincount(block, query * self.entry_best[entries], len(bound)) + 1e-9  # more than rounding errors
        order = np.argsort(-bound, kind="stable")
        least = 0.0
        for blocks in (order[:FIRST_BLOCKS], order[FIRST_BLOCKS:]):
            live = np.zeros(len(bound), dtype=bool)
            live[blocks] = bound[blocks] > least
            read = np.flatnonzero(live[block])
            postings, lengths = _ranges(self.entry_start[entries[read]], self.entry_start[entries[read] + 1])
            scores = scores + np.bincount(self.example[postings], np.repeat(query[read], lengths) * self.weight[postings], len(scores))
            least = np.partition(scores, -k)[-k] if len(scores) > k else 0.0
        scores = scores.round(12)  # so that ties do not depend on the texts scored together
        near = np.flatnonzero((scores >= round(least, 12)) & (scores > 0))
        near = near[np.argsort(-scores[near], kind="stable")][:k]
        return near, scores[near]

    def score(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[float, list[int]]]:
        """Per text, the share of toxic votes near it and the doc_ids of the voters."""
        if len(self.seen) >= _REMEMBERED:
            self.seen.clear()
        keys = [blake2b(places.tobytes() + counts.tobytes(), digest_size=16).digest() for places, counts in texts]
        fresh = {key: text for key, text in zip(keys, texts) if len(text[0]) and key not in self.seen}
        if fresh:
            for (key, text), scores in zip(fresh.items(), self.common_cosines(list(fresh.values()))):
                near, cosine = self.nearest(*text, scores)
                votes = cosine * self.votes[near]
                self.seen[key] = (float((votes @ self.toxic[near] + PRIOR_VOTES * self.rate) / (votes.sum() + PRIOR_VOTES)),
                                  self.doc_ids[near].tolist())
        return [self.seen[key] if len(places) else (self.plain_rate, []) for key, (places, _) in zip(keys, texts)]


def _word_counts(texts: pa.Array, vocabulary: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct words of each text and their counts: hashes, or places in a vocabulary."""
    for _, _, data, offsets in text_slices(texts):
        words, _, _, first = find_words(data, offsets, ALPHANUMERIC)
        if vocabulary is None:
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                yield np.unique(words[a:b], return_counts=True)
            continue
        maybe = np.zeros(1 << 16, dtype=bool)
        maybe[vocabulary >> np.uint64(48)] = True
        at = np.flatnonzero(maybe[words >> np.uint64(48)])
        place = np.searchsorted(vocabulary, words[at])
        place[place == len(vocabulary)] = 0
        real = vocabulary[place] == words[at] if len(vocabulary) else np.zeros(0, dtype=bool)
        at, place = at[real], place[real]
        edges = np.searchsorted(at, first)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            yield np.unique(place[a:b], return_counts=True) if b > a else (place[:0], place[:0])


def fit_nearest_examples(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> NearestExamples:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the ``text`` of ``docs``.

    Uses at most :data:`SAMPLE_DOCS` examples of each class, picked by a hash of
    ``doc_id``, among the rows where ``learn`` holds; their votes are weighted so
    that the classes keep their true proportion. Other labels are ignored, a
    repeated text counts once, and contradicting labels of a document both count.
    """
    usable = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    usable = checkpointed((usable if learn is None else usable.where(learn)).select(F.col("doc_id").cast("long"), "toxic").distinct())
    totals = {r.toxic: r["count"] for r in usable.groupBy("toxic").count().collect()}
    chosen = [usable.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS) for c in (0, 1)]
    texts = checkpointed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text IS NOT NULL")
                         .join(F.broadcast(checkpointed(chosen[0].unionAll(chosen[1]))), "doc_id")  # bounded by the sample size
                         .groupBy("text", "toxic").agg(F.min("doc_id").alias("doc_id")))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_word_counts(batch.column(2)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array([x[i].view(np.int64) for x in found], pa.list_(pa.int64())) for i in (0, 1))],
                names=["doc_id", "toxic", "words", "counts"])

    rows = (texts.select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text")
            .mapInArrow(counted, "doc_id long, toxic int, words array<long>, counts array<long>")
            .toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending")]).combine_chunks())  # bounded by the sample size
    return learned(*(rows.column(c).to_numpy() for c in ("doc_id", "toxic", "words", "counts")), totals)


def learned(doc_ids: np.ndarray, toxic: np.ndarray, words: np.ndarray, counts: np.ndarray, totals: dict[int, int]) -> NearestExamples:
    """The searchable examples, from the distinct words of each and their counts;
    ``totals`` has the number of labelled texts of each class."""
    n = np.bincount(toxic, minlength=2)
    lengths = np.array([len(x) for x in words], dtype=np.int64)
    flat = np.concatenate([np.zeros(0, dtype=np.int64), *words]).view(np.uint64)
    vocabulary, place = np.unique(flat, return_inverse=True)
    with_word = [np.bincount(place[np.repeat(toxic, lengths) == c], minlength=len(vocabulary)) for c in (0, 1)]
    weights = word_weights(with_word[1], with_word[0], max(n[1], 1), max(n[0], 1))
    telling = weights > 0
    number = np.cumsum(telling) - 1
    vectors = [(number[p[telling[p]]], c[telling[p]]) for p, c in zip(np.split(place, np.cumsum(lengths)[:-1]), counts)]
    vocabulary, weights = vocabulary[telling], weights[telling]
    stands_for = np.array([totals.get(c, 0) / max(n[c], 1) for c in (0, 1)])
    votes = stands_for[toxic]
    share = lambda own: float(votes[own] @ toxic[own] / max(votes[own].sum(), 1e-9))
    plain = np.array([not len(p) for p, _ in vectors], dtype=bool)
    rate = share(np.ones(len(toxic), dtype=bool))
    # Examples with the same heaviest word lie together, so that few blocks can hold the nearest.
    known = sorted(np.flatnonzero(~plain).tolist(), key=lambda i: (vectors[i][0][weights[vectors[i][0]].argmax()], i))
    model = NearestExamples(vocabulary, weights, doc_ids[known], votes[known] / min(stands_for[stands_for > 0], default=1.0),
                            toxic[known].astype(float), share(plain) if plain.any() else rate, rate)
    model.index([vectors[i] for i in known])
    return model


def score_toxicity(docs: DataFrame, model: NearestExamples) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence`` (doc_ids of the nearest
    labelled examples) of every row.

    Reads ``doc_id`` and ``text``; other columns are ignored. A text that is NULL,
    empty or without any word of the examples gets the share of toxic texts among
    such examples, or among all if there are none, and no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = _word_counts(batch.column(1), shared.value.words), []
            while some := list(islice(texts, TEXTS)):
                found += shared.value.score(some)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.int64()))],
                names=["doc_id", "score", "evidence"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, evidence array<long>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_nearest_examples(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
