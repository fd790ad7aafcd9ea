"""A saved index for the vectors nearest to others by cosine.

The vectors are dealt into lists, each around one centroid, and saved list by list. A
search looks only through the lists whose centroids are nearest to its vector. How many
that are is measured when the index is built: exact neighbours of some vectors are looked
for over the whole table, and so many lists are visited as hold nearly all of them.

The lists hold whole vectors rather than compressed codes. A search for many vectors
reads every list once for all of them, so codes would save little there and cost a second
look at the vectors for exact results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.sources.sinks import latest_version, write_version

#: Most vectors that the centroids are fitted to, fewest for each, and rounds of fitting.
SAMPLE_VECTORS, LIST_SAMPLE, FIT_ROUNDS = 50_000, 32, 10
#: Vectors whose exact neighbours are looked for, and the share that the visited lists must hold.
MEASURED_VECTORS, MEASURED_SHARE = 256, 0.985
#: Vectors of a list, and searches for it, that one task compares at once.
BLOCK_VECTORS, BLOCK_SEARCHES = 8000, 16_000

_VECTORS = "list int, id long, vector array<float>"
_NEIGHBOURS = "probe_id long, id long, similarity double"


@dataclass
class Lists:
    """Centroids of all vectors of one length, and how to search them."""

    first: int  # number of the first list; the others follow
    centroids: np.ndarray
    visited: int
    sizes: np.ndarray

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Numbers of the ``count`` lists nearest to each vector, nearest first if one."""
        away = -(vectors @ self.centroids.T)
        if count >= len(self.centroids):
            return np.tile(np.arange(len(self.centroids)), (len(vectors), 1))
        return np.argpartition(away, count - 1, axis=1)[:, :count]

    @property
    def blocks(self) -> np.ndarray:
        return np.maximum(1, -(-self.sizes // BLOCK_VECTORS))

    @property
    def parts(self) -> np.ndarray:
        """Into how many parts the searches of each list are split: about as many
        searches visit a list as it has vectors, times the lists that each visits."""
        return np.maximum(1, -(-self.sizes * self.visited // BLOCK_SEARCHES))


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of length 1, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _lists_of(unit: np.ndarray) -> pa.Array:
    """Rows of a matrix as a list column in single precision."""
    return pa.FixedSizeListArray.from_arrays(pa.array(unit.ravel().astype(np.float32)), unit.shape[1]).cast(pa.list_(pa.float32()))


def _by_length(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    lengths = np.diff(batch.column(column).offsets.to_numpy())
    for n in np.unique(lengths).tolist():
        yield n, batch.filter(pa.array(lengths == n))


def _fit(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` centroids of unit vectors."""
    centroids = sample[:count].copy()
    for _ in range(FIT_ROUNDS if count > 1 else 0):
        own = np.concatenate([(part @ centroids.T).argmax(axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centroids)
    return centroids


def _top(ids: np.ndarray, vectors: np.ndarray, probe_ids: np.ndarray, probes: np.ndarray, k: int) -> pa.Table:
    """The ``k`` nearest of ``vectors`` for each probe but the probe itself; ties by id."""
    found: list[list[np.ndarray]] = [[], [], []]
    for at in range(0, len(probes), 512):
        own_ids, own = probe_ids[at:at + 512], probes[at:at + 512]
        near = own @ vectors.T
        near[own_ids[:, None] == ids] = -np.inf
        last = near.min(axis=1) if k >= len(ids) else -np.partition(-near, k - 1, axis=1)[:, k - 1]
        row, column = np.nonzero((near >= last[:, None] - 1e-12) & (near > -np.inf))
        # Summed in one order, so that equal vectors are equally similar in every task.
        exact = np.clip((own[row] * vectors[column]).sum(axis=1), -1, 1)
        order = np.lexsort((ids[column], -exact, row))
        row, column, exact = row[order], column[order], exact[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        for out, values in zip(found, (own_ids[row], ids[column], exact)):
            out.append(values[place < k])
    return pa.table({name: np.concatenate(f) if f else np.zeros(0, dtype=kind) for name, f, kind in
                     zip(("probe_id", "id", "similarity"), found, (np.int64, np.int64, np.float64))})


def _best(found: DataFrame, k: int) -> DataFrame:
    order = W.partitionBy("probe_id").orderBy(F.desc("similarity"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_vectors(vectors: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows with a non-zero vector of finite elements and an id."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def build_index(vectors: DataFrame, id_col: str, vec_col: str, path: str, k: int = 10) -> None:
    """Save an index of ``vectors`` as a new version below ``path``.

    Rows whose vector is NULL, zero or not finite are left out. Ids must be unique. ``k`` is
    the number of neighbours that searches will mostly ask for.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, id_col, vec_col)
    counts = {r.n: r["count"] for r in usable.groupBy(F.size("vector").alias("n")).count().collect()}  # one row per length
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).toArrow().combine_chunks()
    fitted = {n: _matrix(own.column(1)) for batch in sample.to_batches() for n, own in _by_length(batch, 1)}
    lists, first = {}, 0
    for n, count in sorted(counts.items()):
        own = fitted.get(n, np.zeros((0, n)))
        centroids = _fit(own, max(1, min(round(count ** 0.5), len(own) // LIST_SAMPLE))) if len(own) else np.zeros((1, n))
        lists[n] = Lists(first, centroids, len(centroids), np.zeros(len(centroids), dtype=np.int64))
        first += len(centroids)
    shared = spark.sparkContext.broadcast(lists)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, own in _by_length(batch, 1):
                unit, of = _matrix(own.column(1)), shared.value[n]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((of.first + of.nearest(unit, 1)[:, 0]).astype(np.int32)), own.column(0), _lists_of(unit)],
                    names=["list", "id", "vector"])

    placed = usable.mapInArrow(assign, _VECTORS).repartitionByRange("list", F.xxhash64("id")).sortWithinPartitions("list", "id")
    saved = spark.read.schema(_VECTORS).parquet(write_version(spark, placed, f"{path}/vectors", keep=2))
    sizes = {r.list: r["count"] for r in saved.groupBy("list").count().collect()}  # one row per list
    probes = {n: (ids[:MEASURED_VECTORS], own[:MEASURED_VECTORS]) for n, own in fitted.items()
              for ids in [np.concatenate([b.column(0).to_numpy() for batch in sample.to_batches() for m, b in _by_length(batch, 1) if m == n])]}
    measured = spark.sparkContext.broadcast(probes)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, own in _by_length(batch, 2):
                if n in measured.value:
                    ids = own.column(1).to_numpy()
                    found = _top(ids, _matrix(own.column(2)), *measured.value[n], k)
                    order = np.argsort(ids)
                    at = order[np.searchsorted(ids[order], found.column("id").to_numpy())]
                    yield from found.append_column("list", own.column(0).take(pa.array(at))).combine_chunks().to_batches()

    near: dict[int, list[int]] = {}
    for r in _best(saved.mapInArrow(exact, f"{_NEIGHBOURS}, list int"), k).collect():  # k rows per measured vector
        near.setdefault(r.probe_id, []).append(r.list)
    rows = []
    for n, of in lists.items():
        places = []
        for i, own in zip(*probes.get(n, ((), ()))):
            place = np.argsort(np.argsort(-(of.centroids @ own), kind="stable"))
            places += [int(place[number - of.first]) + 1 for number in near.get(int(i), [])]
        visited = int(np.quantile(places, MEASURED_SHARE, method="higher")) if places else len(of.centroids)
        rows += [(of.first + i, n, visited, sizes.get(of.first + i, 0), c.tolist()) for i, c in enumerate(of.centroids)]
    made = spark.createDataFrame(rows, "list int, length int, visited int, size long, centroid array<double>")
    write_version(spark, made, f"{path}/lists", one_file=True, keep=2)


def search_index(spark: SparkSession, path: str, probes: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of the newest index below ``path`` for each probe.

    ``probes`` has ``id`` and ``vector``; without it all vectors of the index are probes. A
    probe is never its own neighbour, and has fewer than ``k`` only if there are no more.
    Returns ``probe_id``, ``rank`` (from 1, ties by id), ``id`` and ``similarity``.
    """
    folders = [latest_version(spark, f"{path}/{part}") for part in ("vectors", "lists")]
    if None in folders:
        raise FileNotFoundError(f"no complete index under {path}")
    saved = spark.read.schema(_VECTORS).parquet(folders[0])
    lists: dict[int, Lists] = {}
    for r in sorted(spark.read.parquet(folders[1]).collect(), key=lambda r: r.list):
        own = lists.setdefault(r.length, Lists(r.list, np.zeros((0, r.length)), r.visited, np.zeros(0, dtype=np.int64)))
        own.centroids, own.sizes = np.vstack((own.centroids, r.centroid)), np.append(own.sizes, r.size)
    for own in lists.values():
        # Enough lists for k neighbours and the probe, whichever they are.
        while own.visited < len(own.sizes) and np.sort(own.sizes)[:own.visited].sum() <= k:
            own.visited += 1
    shared = spark.sparkContext.broadcast(lists)
    names = ["list", "block", "part", "id", "vector"]
    schema = "list int, block int, part int, id long, vector array<float>"

    def cells(ids: pa.Array, vectors: pa.Array, of: Lists, rows: np.ndarray, own: np.ndarray, fixed: np.ndarray, copies: np.ndarray, probe: bool) -> pa.RecordBatch:
        """Each row once for every cell it belongs to: a vector in one block and all parts, a probe in one part and all blocks."""
        times = copies[own]
        row = np.repeat(np.arange(len(rows)), times)
        other = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
        one = (ids.to_numpy()[rows] % fixed[own])[row]
        block, part = (other, one) if probe else (one, other)
        take = pa.array(rows[row])
        return pa.RecordBatch.from_arrays(
            [pa.array((of.first + own[row]).astype(np.int32)), pa.array(block.astype(np.int32)), pa.array(part.astype(np.int32)),
             ids.take(take), vectors.take(take)], names=names)

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, own in _by_length(batch, 2):
                of = shared.value[n]
                yield cells(own.column(1), own.column(2), of, np.arange(own.num_rows), own.column(0).to_numpy() - of.first, of.blocks, of.parts, False)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):  # each probe is sent to all lists it visits
                for n, own in _by_length(batch.slice(at, 1000), 1):
                    if n in shared.value:
                        of = shared.value[n]
                        unit = _matrix(own.column(1))
                        near = of.nearest(unit, of.visited)
                        rows = np.repeat(np.arange(own.num_rows), near.shape[1])
                        yield cells(own.column(0), _lists_of(unit), of, rows, near.ravel(), of.parts, of.blocks, True)

    def compare(vectors: pa.Table, searches: pa.Table) -> pa.Table:
        sides = [(t.column("id").to_numpy(), _matrix(t.column("vector").combine_chunks()) if len(t) else np.zeros((0, 1))) for t in (vectors, searches)]
        if not len(vectors) or not len(searches):
            sides = [(np.zeros(0, dtype=np.int64), np.zeros((0, 1)))] * 2
        return _top(*sides[0], *sides[1], k)

    if probes is None:
        probes = saved.select("id", "vector")
    else:
        probes = usable_vectors(probes, "id", "vector")
    key = ["list", "block", "part"]
    found = (saved.mapInArrow(stored, schema).groupBy(*key).cogroup(probes.mapInArrow(asked, schema).groupBy(*key))
             .applyInArrow(compare, _NEIGHBOURS))
    return _best(found, k).select("probe_id", F.col("rank").cast("int").alias("rank"), "id", "similarity")
