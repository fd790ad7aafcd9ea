"""Connected components of a link table, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpointed

#: Rows of a two-column key table that may be broadcast (about 16 bytes each).
BROADCAST_ROWS = 200_000


def sized(table: DataFrame, rows: int | None = None) -> DataFrame:
    """``table``, a narrow checkpointed one, marked for broadcast if it has at
    most :data:`BROADCAST_ROWS` rows; a larger one is joined by a shuffle."""
    rows = table.count() if rows is None else rows
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def _smallest(links: DataFrame) -> DataFrame:
    """Links with the smallest neighbour of their first node. The join key is a
    struct so that both sides are shuffled for the join and a hot node is split."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return (links.withColumn("k", F.struct("u"))
            .join(least.select(F.struct("u").alias("k"), "m"), "k").drop("k"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every linked node.

    ``links`` has two integer columns; direction, repeats and links of a node to
    itself do not matter, links with a NULL end are ignored. Alternates between
    tying larger neighbours and tying smaller neighbours to the smallest one,
    until every component is a star around its smallest node. The number of
    rounds grows with the logarithm of the longest chain.
    """
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    links = checkpointed(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                         .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    state = None
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (_smallest(both).where("v > u")
                  .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        tied = _smallest(larger)
        links = checkpointed(
            tied.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                          F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u != v").distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
