"""Deal documents into shards of equal size by vector bin packing.

Rows with the same text form a group. A group weighs bytes, tokens and rows, each
as a part of one shard's fair share, and goes to the shard where the dot product
of its weight and the shard's free room is highest. Bytes count most in it.

The few groups above 1/64 of a shard are placed first, by one plan for all
shards; a group with more bytes than a whole shard is cut into quarter shards, no
other group is ever cut. All other groups are dealt by hash into buckets of a few thousand, and every bucket fills
its part of the room that is left, in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.session import checkpointed

#: Part of a shard above which a group is placed ahead of the others. At most
#: three times as many groups per shard can exceed 1/HEAVY of one.
HEAVY = 64
#: Groups that one bucket places.
BUCKET_GROUPS = 4000
#: Rows that are numbered together.
BLOCK_ROWS = 500
_MEASURES = ["bytes", "tokens", "rows"]
#: How much each measure counts when a shard is chosen. With a lower weight of the
#: bytes, shards of a small corpus differ by over half a percent in them.
IMPORTANCE = np.array([100.0, 1.0, 1.0])


def pack(weights: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Shard of each item, largest items first.

    ``weights`` is items x measures, ``room`` shards x measures and is used up.
    """
    placed = np.zeros(len(weights), dtype=np.int64)
    for i in np.argsort(-(weights @ IMPORTANCE), kind="stable"):
        best = int(np.argmax(room @ (weights[i] * IMPORTANCE)))
        room[best] -= weights[i]
        placed[i] = best
    return placed


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and place of every row.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``size`` (UTF-8 bytes plus 8), ``text_crc32``, ``shard`` (0 to ``shards`` - 1)
    and ``slot`` (0, 1, ... in each shard). A NULL text has no bytes and is equal
    to other NULLs. Equal texts share a shard unless their bytes exceed one.
    """
    spark = docs.sparkSession
    rows = checkpointed(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("tokens"),
        F.xxhash64("text").alias("text_hash")))
    key, sums = ["text_crc32", "text_hash"], [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"),
                                              F.count("*").alias("rows")]
    groups = checkpointed(rows.groupBy(*key).agg(*sums))
    total = groups.agg(F.count("*").alias("n"), *(F.sum(m).alias(m) for m in _MEASURES)).first()
    share = {m: max(total[m] or 0, 1) / shards for m in _MEASURES}
    part = F.greatest(*(F.col(m) / share[m] for m in _MEASURES))

    # At most 3 x HEAVY x shards groups.
    bytes_part = F.col("bytes") / share["bytes"]
    heavy = [(*r[:2], int(np.ceil(r["part"] * 4)) if r["part"] > 1 else 1)
             for r in groups.where(part > 1 / HEAVY).select(*key, bytes_part.alias("part")).collect()]
    schema = "text_crc32 long, text_hash long, pieces int"
    pieces = F.broadcast(spark.createDataFrame(heavy, schema))
    rows = rows.join(pieces, key, "left").withColumn(
        "piece", F.when(F.col("pieces") > 1, F.pmod(F.xxhash64("doc_id"), "pieces")).otherwise(F.lit(0)).cast("int"))
    room = np.ones((shards, len(_MEASURES)))
    loads = rows.where("pieces IS NOT NULL").groupBy(*key, "piece").agg(*sums).orderBy(*key, "piece").collect() if heavy else []
    weights = np.array([[r[m] / share[m] for m in _MEASURES] for r in loads]).reshape(-1, len(_MEASURES))
    first = [(r["text_crc32"], r["text_hash"], r["piece"], int(s)) for r, s in zip(loads, pack(weights, room))]

    free = np.maximum(room, 0)
    free /= np.maximum(free.sum(axis=0), 1e-9)

    def fill(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values(key)
        light = bucket[_MEASURES].to_numpy(dtype=float) / list(share.values())
        return bucket[key].assign(piece=0, shard=pack(light, free * light.sum(axis=0)))

    buckets = max(1, -(-total["n"] // BUCKET_GROUPS))
    placed_schema = "text_crc32 long, text_hash long, piece int, shard int"
    placed = (groups.join(pieces, key, "left_anti")
              .groupBy(F.pmod(F.xxhash64(*key), F.lit(buckets)).alias("bucket")).applyInPandas(fill, placed_schema)
              .unionAll(spark.createDataFrame(first, placed_schema)))
    # A struct key has both sides shuffled for this join, so a text with many copies is split.
    whole = F.struct(*key, "piece")
    dealt = checkpointed(
        rows.withColumn("k", whole).join(placed.select(whole.alias("k"), "shard"), "k")
        .select("doc_id", "size", "text_crc32", "shard",
                F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(max(1, -(-(total["rows"] or 0) // (shards * BLOCK_ROWS))))).alias("block")))
    inside = F.row_number().over(W.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")) - 1
    before = W.partitionBy("shard").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    offsets = (dealt.groupBy("shard", "block").agg(F.count("*").alias("n"))
               .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    return (dealt.withColumn("inside", inside).join(offsets, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("inside")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """The corpus in 24 shards of near equal bytes. ``grown_shard`` is NULL: one
    more shard would deal all documents anew."""
    placed = shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
