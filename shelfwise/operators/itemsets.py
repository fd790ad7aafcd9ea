"""Sets of items that often occur together, and the rules they give."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.baskets import BLOCK_ROWS, flat_baskets, stretches
from shelfwise.operators.ordering import numbered_in_order
from shelfwise.session import checkpointed


def _grown(items: tuple[int, ...], others: list[tuple[int, np.ndarray]], least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """All frequent sets that add some of ``others`` to ``items``. Each of them comes with the
    baskets that hold it together with ``items``."""
    for i, (item, baskets) in enumerate(others):
        bigger = (*items, item)
        yield bigger, len(baskets)
        both = ((other, np.intersect1d(baskets, held, assume_unique=True)) for other, held in others[i + 1:])
        yield from _grown(bigger, [(other, held) for other, held in both if len(held) >= least], least)


def _sets_of_block(flat: np.ndarray, lengths: np.ndarray, block: int, blocks: int, least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Frequent sets whose smallest item is in ``block``, from baskets of ascending items laid end to end."""
    ends = np.cumsum(lengths)
    at = np.flatnonzero(flat % blocks == block)
    at = at[np.argsort(flat[at], kind="stable")]
    for own in np.split(at, np.flatnonzero(np.diff(flat[at])) + 1):
        basket = np.searchsorted(ends, own, side="right")
        after = ends[basket] - own - 1
        if np.count_nonzero(after) < least:
            continue
        other, baskets = flat[stretches(own + 1, after)], np.repeat(basket, after)
        order = np.argsort(other, kind="stable")
        found, first, n = np.unique(other[order], return_index=True, return_counts=True)
        frequent = [(int(found[i]), baskets[order[first[i]:first[i] + n[i]]]) for i in np.flatnonzero(n >= least)]
        yield from _grown((int(flat[own[0]]),), frequent, least)


def _frequent_sets(held: DataFrame, least: int) -> DataFrame:
    """``items`` (numbers) and ``n_together`` of all sets of two or more items that at least
    ``least`` baskets hold. ``held`` has ``basket`` and ``no``, the item's number, from the
    rarest item to the most frequent one.

    A set is counted where its rarest item is. A basket goes to each block of items it has,
    from its rarest item there on. So very frequent items, which nearly all baskets hold,
    bring few others along, and a very long basket is copied once for each block, not for
    each of its items.
    """
    blocks = held.count() // BLOCK_ROWS + 1
    baskets = held.groupBy("basket").agg(F.sort_array(F.collect_list("no")).alias("items")).where(F.size("items") > 1)
    in_blocks = F.transform("items", lambda x: x % blocks)
    parts = baskets.select("items", in_blocks.alias("in"), F.explode(F.array_distinct(in_blocks)).alias("block")).select(
        "block", F.slice("items", F.array_position("in", F.col("block")).cast("int"), F.size("items")).alias("items")).where(F.size("items") > 1)

    def grow(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, lengths = flat_baskets(batches)
        found = _sets_of_block(flat, lengths, key[0].as_py(), blocks, least)
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array([list(s) for s, _ in some], pa.list_(pa.int32())), pa.array([n for _, n in some], pa.int64())],
                                             names=["items", "n_together"])

    return parts.groupBy("block").applyInArrow(grow, "items array<int>, n_together long")


def frequent_rules(rows: DataFrame, basket: str, item: str, least: int) -> DataFrame:
    """Rules from all sets of two or more items that at least ``least`` baskets hold together.

    A basket is the set of distinct items of one ``basket`` value. For each such set and each
    item in it, returns the other items (``antecedent``, ascending), the item (``consequent``),
    ``n_together``, ``confidence`` (baskets with the whole set per basket with the antecedent)
    and ``lift`` (confidence by the item's share of all baskets). All are exact.

    Items in fewer than ``least`` baskets are dropped first, as they cannot add to a set.
    """
    held = rows.select(F.col(basket).alias("basket"), F.col(item).alias("item")).distinct()
    total = held.agg(F.count_distinct("basket").alias("n")).first()["n"]
    singles = numbered_in_order(held.groupBy("item").agg(F.count("*").alias("n")).where((F.col("n") >= least) & F.col("item").isNotNull()), ["n", "item"], "no")
    numbers = checkpointed(_frequent_sets(checkpointed(held.join(singles, "item").select("basket", "no")), least))
    names = numbers.select("items", "n_together", F.explode("items").alias("no")).join(singles.select("no", "item"), "no")
    sets = checkpointed(names.groupBy(F.col("items").alias("numbers"), "n_together").agg(F.sort_array(F.collect_list("item")).alias("items")).drop("numbers"))
    rules = sets.select("n_together", F.explode("items").alias("consequent"), "items").select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "n_together")
    known = sets.select(F.col("items").alias("antecedent"), F.col("n_together").alias("n_antecedent")).unionAll(
        singles.select(F.array("item"), "n"))
    share = singles.select(F.col("item").alias("consequent"), (F.col("n") / F.lit(total)).alias("share"))
    confidence = F.col("n_together") / F.col("n_antecedent")
    return rules.join(known, "antecedent").join(share, "consequent").select(
        "antecedent", "consequent", "n_together", confidence.alias("confidence"), (confidence / F.col("share")).alias("lift"))
