"""Mix sources to target weights.

Everything runs as DataFrame expressions: words are summed per source, each
source gets a target and so a repetition rate, and every document is taken
``floor(rate)`` times plus once more with a chance equal to the fraction. That
chance is drawn from a hash of the document, so reruns take the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.llm.components import sized
from shelfwise.session import checkpointed

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in code
    point order, NULL last, have the ``weights`` in turn and split ``share`` times
    all words by them. No target exceeds ``most`` times the source's size; what is
    cut off goes to the other sources by weight. Adds ``target``.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*map(F.lit, map(float, weights)))[(F.row_number().over(order) - 1) % len(weights)]
    ranked = sizes.withColumn("weight", weight).withColumn("room", F.col("source_size") * float(most))
    # Sources fill up in order of room per weight. The level at which the rest
    # shares what is left rises until the last full source and falls after it.
    filling = W.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, all_ = filling.rowsBetween(W.unboundedPreceding, -1), W.partitionBy()
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    level = ((F.sum("source_size").over(all_) * float(share) - before("room"))
             / (F.sum("weight").over(all_) - before("weight")))
    return (ranked.withColumn("level", level).withColumn("level", F.max("level").over(all_))
            .select("source", "source_size", F.least("room", F.col("weight") * F.col("level")).alias("target")))


def repeats(rate: Column, draw: Column, most: float = MOST_REPEATS) -> Column:
    """Copies to take at ``rate``; ``draw`` is uniform in [0, 1)."""
    whole = F.floor(rate)
    return F.least(whole + (draw < rate - whole).cast("long"), F.lit(int(most)))


def _measured(docs: DataFrame, seed: int) -> list[Column]:
    """Words of a document and its place in [0, 1)."""
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) / float(1 << 53)
    return [F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("__size"), draw.alias("__draw")]


def _with_rates(docs: DataFrame, sizes: DataFrame, **options) -> DataFrame:
    """``docs`` with ``__copies`` and the source's figures, joined on the source."""
    targets = checkpointed(source_targets(sizes.select("source", "source_size"), **options)
                           .select(F.col("source").alias("__source"), "source_size", "target"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    renamed = targets.select("__source", F.col("source_size").alias("__source_size"), F.col("target").alias("__target"),
                             rate.alias("__rate"))
    return docs.join(sized(renamed), docs["source"].eqNullSafe(renamed["__source"])).withColumn(
        "__copies", repeats(F.col("__rate"), F.col("__draw"), options.get("most", MOST_REPEATS)))


def mixture(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """How often the mix takes each document, one row per input row.

    Reads ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns
    ``doc_id``, ``size`` (words; 0 for a NULL text), ``source_size``, ``target``
    and ``taken`` (words taken, repeats counted). Rows that are equal are taken
    equally often. ``options`` are those of :func:`source_targets`.
    """
    rows = checkpointed(docs.select("doc_id", "source", *_measured(docs, seed)))
    sizes = rows.groupBy("source").agg(F.sum("__size").alias("source_size"))
    return _with_rates(rows, sizes, **options).select(
        "doc_id", F.col("__size").alias("size"), F.col("__source_size").alias("source_size"),
        F.col("__target").alias("target"), (F.col("__size") * F.col("__copies")).alias("taken"))


def mix(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """The mixed corpus: ``docs``, all columns kept, each row as often as it is taken.

    Rows of a source without any words are taken at rate 0, so they go.
    """
    sizes = docs.select("source", _measured(docs, seed)[0]).groupBy("source").agg(F.sum("__size").alias("source_size"))
    mixed = _with_rates(docs.select("*", _measured(docs, seed)[1]), sizes, **options)
    return (mixed.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("__copies").cast("int"))))
            .select(docs.columns))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the standard mix takes from each document of the corpus."""
    return mixture(spark.read.parquet(f"{data_dir}/documents.parquet"))
