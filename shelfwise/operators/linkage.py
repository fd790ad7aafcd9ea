"""Record linkage: texts that differ by few mistyped characters.

Two texts match if their edit distance is at most a tenth of the longer one's length.
With k edits allowed, at least one of any k + 1 separate pieces of the longer text
occurs unchanged in the shorter one, at most k places away. So each text is filed under
the k + 1 separate pieces that are rarest in the whole table, and looked up under all
its own pieces. No match is lost, and a text is filed under common words only where it
has nothing rarer. Each pair found is then measured.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.components import connected_components
from shelfwise.session import checkpointed

#: Code points in a piece; short texts have shorter ones.
PIECE = 7
#: Places of the table of piece frequencies, which is sent to every task (4 bytes each).
FREQUENCY_PLACES = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def normal_text(text: Column) -> Column:
    """Lower-case text with single spaces between words and none around them; an
    empty one is NULL."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))
    return F.when(plain != "", plain)


def edits_allowed(length: int) -> int:
    """Most edits between matching texts of which the longer one has ``length`` code points."""
    return length // 10


def piece_size(length: int) -> int:
    """Pieces that a text of ``length`` code points is filed under must fit side by side."""
    return min(PIECE, length // (edits_allowed(length) + 1))


def piece_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit number for the piece of ``size`` code points at each place."""
    n = max(len(codes) - size + 1, 0)
    total = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        total = (total ^ codes[i:i + n]) * _MULTIPLIER
        total ^= total >> np.uint64(29)
    return total


def rarest_pieces(cost: np.ndarray, size: int, count: int) -> list[int]:
    """Starts of ``count`` pieces that do not overlap and cost least together."""
    n = len(cost)
    best = [np.zeros(n + size)]  # least cost of so many pieces that end at or before each place
    for _ in range(count):
        ending = np.full(n + size, np.inf)
        ending[size:] = cost + best[-1][:n]
        best.append(np.minimum.accumulate(ending))
    starts, end = [], n + size - 1
    for costs in best[:0:-1]:
        end = int(np.searchsorted(-costs[:end + 1], -costs[end]))  # the first place where it costs as little
        end -= size
        starts.append(end)
    return starts


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.uint64)


def _place(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - (FREQUENCY_PLACES - 1).bit_length())


def _lookup_sizes(length: int) -> set[int]:
    """Piece sizes of all texts that one of ``length`` code points could match as the shorter one."""
    longer = length
    sizes = set()
    while longer - length <= edits_allowed(longer):
        if edits_allowed(longer):
            sizes.add(piece_size(longer))
        longer += 1
    return sizes


def _piece_frequencies(texts: DataFrame) -> np.ndarray:
    """How many pieces of all texts fall on each place of a table of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_PLACES, dtype=np.int64)
        for batch in batches:
            found = [piece_hashes(_codes(text), PIECE) for text in batch.column(0).to_pylist()]
            total += np.bincount(_place(np.concatenate(found)).astype(np.int64), minlength=FREQUENCY_PLACES)
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], names=["place", "n"])

    sums = texts.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(FREQUENCY_PLACES, dtype=np.float32)
    out[sums.column("place").to_numpy()] = sums.column("n").to_numpy()
    return out


def similar_texts(texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ids whose texts match. ``texts`` has an ``id`` and a different
    ``text`` (not NULL) in each row."""
    shared = texts.sparkSession.sparkContext.broadcast(_piece_frequencies(texts))

    def filed_under(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        edits = edits_allowed(len(codes))
        if edits:
            size = piece_size(len(codes))
            own = piece_hashes(codes, size)
            at = np.array(rarest_pieces(shared.value[_place(own)], size, edits + 1))
            yield own[at], at

    def looked_up(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for size in sorted(_lookup_sizes(len(codes))):
            own = piece_hashes(codes, size)
            yield own, np.arange(len(own))

    def side(name: str, chosen: Callable[[np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
        def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(row, *f) for row, text in enumerate(batch.column(1).to_pylist()) for f in chosen(_codes(text))]
                if found:
                    row = pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate([f[1] for f in found]).view(np.int64)), batch.column(0).take(row),
                         pa.array(np.concatenate([f[2] for f in found]).astype(np.int32)), batch.column(2).take(row)],
                        names=["piece", f"{name}_id", f"{name}_place", f"{name}_length"])

        return texts.select("id", "text", F.length("text").alias("length")).mapInArrow(
            pieces, f"piece long, {name}_id long, {name}_place int, {name}_length int")

    near = """a_id != b_id AND a_length >= b_length AND a_length - b_length <= a_length div 10
              AND abs(a_place - b_place) <= a_length div 10"""
    # A text has many pieces, which Spark's size estimate does not know: without the hint it
    # would take them for a small table and send all of them through the driver.
    pairs = side("a", filed_under).join(side("b", looked_up).hint("merge"), "piece").where(near).select("a_id", "b_id").distinct()
    text = lambda name: texts.select(F.col("id").alias(f"{name}_id"), F.col("text").alias(f"{name}_text"))
    return (pairs.join(text("a"), "a_id").join(text("b"), "b_id")
            .where("levenshtein(a_text, b_text, cast(length(a_text) div 10 as int)) >= 0")
            .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))


def link_records(records: DataFrame, key: str, text: str) -> DataFrame:
    """Group rows whose texts match, directly or through others.

    Returns ``key``, ``group_id`` (the smallest key of the group) and ``group_size`` (its
    rows). Case and spacing of the text do not matter. A row with a NULL or blank text has a
    group of its own. Equal texts are compared once, however many rows hold them.
    """
    rows = records.select(F.col(key).cast("long").alias("id"), normal_text(F.col(text)).alias("text"))
    texts = checkpointed(rows.where("text IS NOT NULL").groupBy("text").agg(F.min("id").alias("id"), F.count("*").alias("rows")))
    groups = connected_components(similar_texts(texts))
    named = texts.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "text", "rows", F.coalesce("component", "id").alias("group_id"))
    sizes = named.groupBy("group_id").agg(F.sum("rows").alias("group_size"))
    # A struct key has both sides shuffled for the join, so a text that many rows hold is split.
    summary = named.join(sizes, "group_id").select(F.struct("text").alias("k"), "group_id", "group_size")
    return (rows.withColumn("k", F.when(F.col("text").isNotNull(), F.struct("text"))).join(summary, "k", "left")
            .select(F.col("id").alias(key), F.coalesce("group_id", "id").alias("group_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size")))
