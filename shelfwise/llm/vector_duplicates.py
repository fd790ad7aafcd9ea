"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again at a quantile of a random
projection. Vectors close to a split go to both sides, so that near neighbours
rarely part, and several trees make up for those that do. Of the leaves that this
leads a vector to, it enters the few with the closest splits on the way, so that its
copies do not grow with the depth of the trees. A node that a split
would mostly copy to both sides, such as a tight cluster, stays whole. Vectors are
compared exactly, in double precision, with all others in their leaves; a large
leaf is compared as pairs of blocks.

The cuts come from a bounded sample; every vector is sorted into every tree.
Equal vectors are compared once. Vectors within half the linking angle of a common
centre are all linked, so the members of large crowds around a centre are counted and
only compared with vectors outside their crowd. What a leaf reports grows with its vectors, not
with its pairs: a count of links per vector and its smallest linked relative.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components, sized
from shelfwise.session import checkpointed

TREES = 6
#: Vectors in a leaf, about, before those from across the splits.
LEAF_VECTORS = 800
#: Most vectors that the cuts are taken from, and the fewest for one cut.
SAMPLE_VECTORS, CUT_VECTORS = 20_000, 32
#: Quantiles tried for a cut, and the most comparisons that may be left after it, as a share.
QUANTILES, MOST_LEFT = np.arange(1, 8) / 8, 0.9
#: Vectors in a block of a leaf, about; one task compares two blocks.
BLOCK_VECTORS = 3000
#: Width of the overlap, in standard deviations of the projected distance of a linked pair.
OVERLAP = 0.5
#: Most leaves of one tree that a vector enters.
TREE_COPIES = 3
#: Sampled vectors tried as centres of crowds, and the least share of the sample that makes a crowd.
CENTRES_TRIED, CROWD_SHARE = 512, 0.01


def _cut(at: np.ndarray, overlap: float) -> float:
    """The quantile of ``at`` whose two sides need the fewest comparisons, or
    infinity, which keeps all on the low side, if no split saves enough."""
    if not len(at):
        return math.inf
    at = np.sort(at)
    cuts = np.quantile(at, QUANTILES)
    low = np.searchsorted(at, cuts + overlap, side="right") / len(at)
    high = 1 - np.searchsorted(at, cuts - overlap, side="right") / len(at)
    left = low * low + high * high
    return float(cuts[left.argmin()]) if left.min() <= MOST_LEFT else math.inf


def crowd_centres(sample: np.ndarray, similarity: float) -> np.ndarray:
    """Centres with many of ``sample`` within half the linking angle, largest crowd first."""
    tried = sample[:CENTRES_TRIED]
    near = tried @ sample.T >= half_angle(similarity)
    chosen = []
    while len(tried):
        sizes = near.sum(axis=1)
        best = int(sizes.argmax())
        if sizes[best] < max(2, CROWD_SHARE * len(sample)):
            break
        chosen.append(best)
        near &= ~near[best]
    return tried[chosen]


def half_angle(similarity: float) -> float:
    """Cosine of half the angle whose cosine is ``similarity``, a little more for rounding."""
    return math.sqrt((1 + similarity) / 2) + 1e-9


@dataclass
class _Routes:
    """The ways of vectors down one tree."""

    row: np.ndarray
    path: np.ndarray
    strayed: np.ndarray  # squared distances to the splits whose far side was taken, summed

    @classmethod
    def start(cls, n: int) -> _Routes:
        return cls(np.arange(n), np.zeros(n, dtype=np.int64), np.zeros(n))

    def take(self, at: np.ndarray) -> _Routes:
        return _Routes(self.row[at], self.path[at], self.strayed[at])

    def split(self, away: np.ndarray, overlap: float) -> _Routes:
        """One level deeper; vectors within ``overlap`` of the cut go both ways, as long
        as this is among their :data:`TREE_COPIES` straightest ways."""
        low, high = away <= overlap, away > -overlap
        below, above = (self.strayed + np.square(np.where(far, away, 0)) for far in (away > 0, away <= 0))
        found = _Routes(np.concatenate((self.row[low], self.row[high])),
                        np.concatenate((self.path[low] * 2, self.path[high] * 2 + 1)),
                        np.concatenate((below[low], above[high])))
        many = np.bincount(found.row) > TREE_COPIES
        if not many.any():
            return found
        order = np.lexsort((found.path, found.strayed, found.row))
        row = found.row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        return found.take(order[place < TREE_COPIES])


@dataclass
class Forest:
    """Projections and cuts of all trees for vectors of one length."""

    directions: np.ndarray  # trees x levels x dimensions
    cuts: list[list[np.ndarray]]  # by tree and level; deeper levels reuse the last prefix
    overlap: float
    centres: np.ndarray  # of crowds
    within: float  # least cosine of a crowd's members to its centre

    @classmethod
    def fit(cls, sample: np.ndarray, levels: int, similarity: float, seed: int = 0) -> Forest:
        dimensions = sample.shape[1]
        directions = np.random.default_rng([seed, dimensions]).normal(size=(TREES, levels, dimensions))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        overlap = OVERLAP * math.sqrt(2 * (1 - similarity) / dimensions)
        known = max(0, int(math.log2(max(len(sample), 1) / CUT_VECTORS))) if len(sample) > CUT_VECTORS else 0
        of_trees = []
        for tree in directions:
            routes, of_tree = _Routes.start(len(sample)), []
            projected = sample @ tree.T
            for level in range(levels):
                routes = routes.take(np.argsort(routes.path, kind="stable"))
                at = projected[routes.row, level]
                edges = np.searchsorted(routes.path, np.arange(1, 1 << min(level, known)))
                of_tree.append(np.array([_cut(own, overlap) for own in np.split(at, edges)]))
                if level < known:
                    routes = routes.split(at - of_tree[-1][routes.path], overlap)
            of_trees.append(of_tree)
        return cls(directions, of_trees, overlap, crowd_centres(sample, similarity), half_angle(similarity))

    def crowds(self, vectors: np.ndarray) -> np.ndarray:
        """Number of every vector's crowd, -1 for those outside."""
        if not len(self.centres):
            return np.full(len(vectors), -1)
        cosine = vectors @ self.centres.T
        return np.where(cosine.max(axis=1) >= self.within, cosine.argmax(axis=1), -1)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(row, leaf)`` of every leaf that each vector belongs to."""
        rows, codes = [], []
        for tree, (directions, of_tree) in enumerate(zip(self.directions, self.cuts)):
            routes = _Routes.start(len(vectors))
            at = vectors @ directions.T
            for level, cuts in enumerate(of_tree):
                prefix = routes.path >> max(0, level - (len(cuts) - 1).bit_length())
                routes = routes.split(at[routes.row, level] - cuts[prefix], self.overlap)
            rows.append(routes.row)
            codes.append(routes.path * TREES + tree)
        return np.concatenate(rows), np.concatenate(codes)


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as unit rows in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _links(leaf: int, first: np.ndarray, second: np.ndarray, unit: np.ndarray, leaves: list[np.ndarray], similarity: float
           ) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of a row in ``first`` and one in ``second`` that no leaf with a smaller number has as well."""
    rows, columns = [], []
    number = {code: i for i, code in enumerate(sorted({c for x in leaves for c in x.tolist() if c < leaf}))}
    earlier = np.zeros((len(leaves), -(-max(len(number), 1) // 64) * 64), dtype=np.uint8)
    for i, codes in enumerate(leaves):
        earlier[i, [number[c] for c in codes.tolist() if c < leaf]] = 1
    earlier = np.packbits(earlier, axis=1).view(np.uint64)
    others = unit[second].T
    for a in range(0, len(first), 512):
        part = first[a:a + 512]
        i, j = np.nonzero(unit[part] @ others >= similarity)
        i, j = part[i], second[j]
        fresh = (i != j) & ~(earlier[i] & earlier[j]).any(axis=1)
        rows.append(i[fresh])
        columns.append(j[fresh])
    return np.concatenate(rows), np.concatenate(columns)


def vector_duplicates(vectors: DataFrame, similarity: float = 0.9) -> DataFrame:
    """Group the vectors linked by a cosine of at least ``similarity``.

    Reads ``vec_id`` and ``embedding``; other columns are ignored. Returns one row
    per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest vec_id reachable by links, itself included) and
    ``kept`` (``vec_id`` is that one). A vector that is NULL, empty, zero or has a
    NULL or non-finite component is linked with nothing, as are vectors of
    different lengths with each other. A row without vec_id has no links, no
    component and is kept.
    """
    spark = vectors.sparkSession
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0) & ~bad)
    classes = checkpointed(usable.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    sizes = {r.n: r["count"] for r in classes.groupBy(F.size("embedding").alias("n")).count().collect()}  # one row per length
    sample = classes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE_VECTORS).select("embedding").toArrow().column(0).combine_chunks()
    lengths = np.diff(sample.offsets.to_numpy()) if len(sample) else np.zeros(0)
    forests = {}
    for n, count in sizes.items():
        own = sample.filter(pa.array(lengths == n))
        forests[n] = Forest.fit(_matrix(own) if len(own) else np.zeros((0, n)),
                                max(0, math.ceil(math.log2(count / LEAF_VECTORS))), similarity)
    shared = spark.sparkContext.broadcast(forests)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(2).offsets.to_numpy())
            for n in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == n))
                unit = _matrix(own.column(2))
                row, leaf = shared.value[n].leaves(unit)
                order = np.lexsort((leaf, row))
                row, leaf = row[order], leaf[order]
                edges = np.searchsorted(row, np.arange(own.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.ListArray.from_arrays(pa.array(edges), pa.array(leaf)), pa.array(shared.value[n].crowds(unit))],
                    names=["node", "copies", "embedding", "leaves", "crowd"])

    placed = checkpointed(classes.select("node", "copies", "embedding").mapInArrow(
        route, f"node long, copies long, embedding {kind}, leaves array<long>, crowd long"))
    inside = placed.select("*", F.explode("leaves").alias("leaf"), F.size("embedding").alias("dimensions"))
    # Each crowd in a leaf has blocks of its own, which are not compared with each other.
    leaf = W.partitionBy("leaf", "dimensions")  # a row for each crowd at most
    blocks = checkpointed(
        inside.groupBy("leaf", "dimensions", "crowd").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
        .withColumn("end", F.sum("blocks").over(leaf.orderBy("crowd"))).withColumn("last", F.max("end").over(leaf) - 1))
    start = F.col("end") - F.col("blocks")
    apart = lambda block: (F.col("crowd") < 0) | (block < start) | (block >= F.col("end"))
    dealt = (inside.join(sized(blocks), ["leaf", "dimensions", "crowd"])
             .withColumn("own", start + F.pmod(F.xxhash64("node"), "blocks"))
             .withColumn("other", F.explode(F.filter(F.sequence(F.lit(0).cast("long"), "last"), apart)))
             .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other")))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        column = lambda name: group.column(name).combine_chunks()
        nodes, copies = column("node").to_numpy(), column("copies").to_numpy()
        first, second = (np.flatnonzero(column("own").to_numpy() == column(x)[0].as_py()) for x in ("first", "second"))
        if not len(first) or not len(second):
            return pa.table({x: np.zeros(0, dtype=np.int64) for x in ("node", "linked", "root")})
        flat, edges = column("leaves").flatten().to_numpy(), column("leaves").offsets.to_numpy()
        leaves = np.split(flat, (edges - edges[0])[1:-1])
        i, j = _links(column("leaf")[0].as_py(), first, second, _matrix(column("embedding")), leaves, similarity)
        linked = np.bincount(i, copies[j], len(nodes)).astype(np.int64)
        if first[0] != second[0]:
            linked += np.bincount(j, copies[i], len(nodes)).astype(np.int64)
        # Spread the smallest id along the links until nothing changes.
        root = nodes.copy()
        while True:
            before = root.copy()
            np.minimum.at(root, i, root[j])
            np.minimum.at(root, j, root[i])
            if (before == root).all():
                break
        touched = np.flatnonzero(linked)
        return pa.table({"node": nodes[touched], "linked": linked[touched], "root": root[touched]})

    found = checkpointed(dealt.select("node", "copies", "embedding", "leaves", "leaf", "dimensions", "own", "first", "second")
                         .groupBy("leaf", "dimensions", "first", "second").applyInArrow(compare, "node long, linked long, root long"))
    members = placed.where("crowd >= 0").select("node", "copies", F.size("embedding").alias("dimensions"), "crowd")
    crowds = members.groupBy("dimensions", "crowd").agg(F.min("node").alias("root"), F.sum("copies").alias("all"))
    inner = members.join(F.broadcast(crowds), ["dimensions", "crowd"]).select(  # at most 1 / CROWD_SHARE crowds per length
        "node", (F.col("all") - F.col("copies")).alias("linked"), "root")
    found = checkpointed(found.unionAll(inner))
    counts = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    groups = connected_components(found.select("node", "root").distinct())
    summary = checkpointed(classes.join(counts, "node", "left").join(groups, "node", "left").select(
        F.struct("embedding").alias("k"), F.coalesce("component", "node").alias("component"),
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("linked")))
    usable_id = F.when(F.col("vec_id").isNotNull(), F.struct("embedding"))
    return (rows.withColumn("k", usable_id).join(summary, "k", "left")
            .select("vec_id", F.coalesce("linked", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all embeddings linked by a cosine of at least 0.9."""
    return vector_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
