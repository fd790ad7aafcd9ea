"""How tightly the neighbours of a node are linked among themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpointed


def clustering(links: DataFrame) -> DataFrame:
    """Per node of an undirected graph: ``n_neighbours``, ``n_triangles`` (linked pairs of
    neighbours) and ``clustering``, their share of all pairs (NULL with one neighbour).

    ``links`` has two columns of keys; direction, repeats and links of a node to itself do
    not matter, links with a NULL end are ignored.

    Each link is turned towards the end with more neighbours. A triangle is then found once,
    from the one of its nodes that has links to both others. With m links in all no node has
    more than sqrt(2m) turned away from it, so a hub that everything links to makes no pairs.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    pairs = checkpointed(links.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())
    nodes = checkpointed(pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_neighbours")))
    rank = lambda end: nodes.select(F.col("node").alias(end), F.struct("n_neighbours", "node").alias(f"rank_{end}"))
    ranked = pairs.join(rank("a"), "a").join(rank("b"), "b")
    turned = checkpointed(ranked.select(F.least("rank_a", "rank_b").alias("low"), F.greatest("rank_a", "rank_b").alias("high")))
    side = lambda name: turned.select(F.col("low.node").alias("corner"), F.col("high.node").alias(name))
    corners = side("x").join(side("y"), "corner").where("x < y")
    closed = corners.join(pairs.select(F.col("a").alias("x"), F.col("b").alias("y")), ["x", "y"])
    counts = closed.select(F.explode(F.array("corner", "x", "y")).alias("node")).groupBy("node").agg(F.count("*").alias("n_triangles"))
    n = F.col("n_neighbours")
    return (nodes.join(counts, "node", "left").withColumn("n_triangles", F.coalesce("n_triangles", F.lit(0)))
            .select("node", "n_neighbours", "n_triangles", F.when(n > 1, F.col("n_triangles") / (n * (n - 1) / 2)).alias("clustering")))
