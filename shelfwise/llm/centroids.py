"""Centroid clustering that rescans only vectors whose cluster may have changed.

For every vector the distance to its own centroid and to the second nearest one leave
a gap. As long as the centroids have moved by less than that, the vector stays. Each
cluster keeps a heap of these gaps, offset by the drift that the cluster had gathered
when a vector entered. A round compares the heap's head with the drift gathered since,
pops only the vectors whose gap has expired and measures those against all centroids.

Vectors lie in blocks. A block is one row that holds its vectors and their heaps; each
round writes the blocks anew. Only sums over clusters reach the driver. Distances and
means are exact, in whole numbers.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import checkpointed

#: Vectors in a block.
BLOCK_VECTORS = 4096
#: Part of a distance by which bounds are tightened, as a guard against rounding.
SLACK = 1e-9

_STATE = "ids array<long>, vectors binary, width string, keys array<double>, members array<int>, edges array<int>, moved array<long>"


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, vectors x centroids, of whole numbers."""
    largest = max(int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if 4 * vectors.shape[1] * largest ** 2 < 2 ** 53:  # whole numbers up to there are exact as doubles
        v, c = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


class Block:
    """Some vectors with a heap of ``(gap + drift at entry, vector)`` for each cluster."""

    def __init__(self, ids: list, vectors: np.ndarray, heaps: list[list[tuple[float, int]]]):
        self.ids, self.vectors, self.heaps = ids, vectors, heaps

    def reassign(self, centroids: np.ndarray, drift: np.ndarray, new: bool = False) -> np.ndarray:
        """Pop and rescan all vectors whose gap has expired, or all if ``new``. Returns what
        that adds to the clusters' component sums and, in the last column, counts."""
        popped, old = list(range(len(self.ids))) if new else [], []
        for cluster, heap in enumerate(self.heaps):
            while heap and heap[0][0] <= drift[cluster]:
                popped.append(heapq.heappop(heap)[1])
                old.append(cluster)
        moved = np.zeros((len(centroids), self.vectors.shape[1] + 1), dtype=np.int64)
        if popped:
            own = self.vectors[popped].astype(np.int64)
            found = distances(own, centroids)
            nearest = found.argmin(axis=1)
            upper = np.sqrt(found[np.arange(len(own)), nearest])
            found[np.arange(len(own)), nearest] = np.iinfo(np.int64).max
            lower = np.sqrt(found.min(axis=1))
            keys = lower - upper - SLACK * (1 + lower + upper) + drift[nearest]
            for cluster, entry in zip(nearest.tolist(), zip(keys.tolist(), popped)):
                heapq.heappush(self.heaps[cluster], entry)
            counted = np.column_stack((own, np.ones(len(own), dtype=np.int64)))
            np.add.at(moved, nearest, counted)
            if not new:
                np.subtract.at(moved, np.array(old), counted)
        return moved

    def clusters(self) -> np.ndarray:
        out = np.zeros(len(self.ids), dtype=np.int32)
        for cluster, heap in enumerate(self.heaps):
            out[[member for _, member in heap]] = cluster
        return out

    def pack(self, moved: np.ndarray) -> pa.RecordBatch:
        """The block as one row, its vectors in the narrowest whole numbers that hold them."""
        largest = int(np.abs(self.vectors).max(initial=0))
        width = next(w for w in ("i1", "i2", "i4", "i8") if largest <= np.iinfo(w).max)
        entries = [entry for heap in self.heaps for entry in heap]
        edges = np.cumsum([0, *(len(heap) for heap in self.heaps)])
        row = [self.ids, self.vectors.astype(f"<{width}").tobytes(), width, [k for k, _ in entries], [m for _, m in entries],
               edges.tolist(), moved.ravel().tolist()]
        kinds = [pa.list_(pa.int64()), pa.binary(), pa.string(), pa.list_(pa.float64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64())]
        names = ["ids", "vectors", "width", "keys", "members", "edges", "moved"]
        return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], names=names)

    @classmethod
    def unpack(cls, batch: pa.RecordBatch) -> Iterator[Block]:
        for i in range(batch.num_rows):
            ids, data, width, keys, members, edges = (batch.column(c)[i].as_py() for c in range(6))
            entries = list(zip(keys, members))
            yield cls(ids, np.frombuffer(data, dtype=f"<{width}").reshape(len(ids), -1),
                      [entries[a:b] for a, b in zip(edges, edges[1:])])


def _summed(blocks: DataFrame, column: str, shape: tuple[int, ...]) -> np.ndarray:
    """Sum of a list column over all blocks; each task sends one number per place."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(int(np.prod(shape)), dtype=np.int64)
        for batch in batches:
            total += batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1).sum(axis=0)
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], names=["place", "amount"])

    out = np.zeros(int(np.prod(shape)), dtype=np.int64)
    for r in blocks.select(column).mapInArrow(fold, "place long, amount long").groupBy("place").agg(F.sum("amount").alias("amount")).collect():
        out[r.place] = r.amount
    return out.reshape(shape)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids.

    Vectors are used in whole numbers, ``floor(scale * x)``. The first centroids are those
    with the smallest SHA-256 of ``1:<vec_id>``. In each round all vectors go to the nearest
    centroid (ties: the smaller number), and every centroid that has any becomes the floor of
    their mean. Then they are assigned once more.

    Reads ``vec_id`` and ``embedding``; other columns are ignored. Returns ``vec_id``,
    ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed
    over the cluster and over all) and ``centroid_sha256`` (of its components, joined by
    commas). Vectors of another length, with NULL or non-finite components, or so large that a
    squared distance could exceed a long integer are left out. Repeated rows count as often as
    they occur, rows without vec_id too.
    """
    spark = vectors.sparkSession
    most = int((2 ** 62 / dimensions) ** 0.5 / 2) / scale
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < most, F.lit(False))))
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = rows.orderBy(order, "embedding").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    whole = lambda x: np.floor(scale * np.asarray(x, dtype=np.float64)).astype(np.int64)
    centroids = whole([r.embedding for r in first])
    k, drift = len(centroids), np.zeros(len(centroids))

    def start(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(at, BLOCK_VECTORS)
                values = whole(part.column(1).flatten().to_numpy()).reshape(part.num_rows, dimensions)
                block = Block(part.column(0).to_pylist(), values, [[] for _ in range(k)])
                yield block.pack(block.reassign(centroids, np.zeros(k), new=True))

    def again(centroids: np.ndarray, drift: np.ndarray):
        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in Block.unpack(batch):
                    yield block.pack(block.reassign(centroids, drift))
        return step

    blocks = checkpointed(rows.mapInArrow(start, _STATE)) if rounds else None
    sums = np.zeros((k, dimensions + 1), dtype=np.int64)
    for number in range(rounds):
        if number:
            blocks = checkpointed(blocks.mapInArrow(again(centroids, drift), _STATE))
        sums = sums + _summed(blocks, "moved", sums.shape)
        held, before = sums[:, -1] > 0, centroids
        centroids = before.copy()
        centroids[held] = sums[held, :-1] // sums[held, -1:]
        steps = np.sqrt(((centroids - before) ** 2).sum(axis=1)) * (1 + SLACK)
        others = [max(np.delete(steps, c), default=0.0) for c in range(k)]
        drift = drift + steps + others

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in Block.unpack(batch):
                block.reassign(centroids, drift)
                own, inertia = block.clusters(), np.zeros(k, dtype=np.int64)
                away = ((block.vectors - centroids[own]) ** 2).sum(axis=1)
                np.add.at(inertia, own, away)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tolist() if isinstance(x, np.ndarray) else x], pa.list_(kind)) for x, kind in
                     ((block.ids, pa.int64()), (own, pa.int32()), (away, pa.int64()), (inertia, pa.int64()))],
                    names=["vec_id", "cluster", "distance", "inertia"])

    done = checkpointed((blocks if rounds else rows.mapInArrow(start, _STATE)).mapInArrow(
        finish, "vec_id array<long>, cluster array<int>, distance array<long>, inertia array<long>"))
    inertia = _summed(done, "inertia", (k,)).tolist()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cluster"))
    return (done.select(F.inline(F.arrays_zip("vec_id", "cluster", "distance")))
            .select("vec_id", "cluster", "distance", of_cluster(inertia).cast("long").alias("cluster_inertia"),
                    F.lit(sum(inertia)).cast("long").alias("inertia"), of_cluster(digests).alias("centroid_sha256")))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 16 clusters after three rounds."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
