"""Relationship aggregates over the ``related`` map (product -> lists of keys).

The lists are exploded into an edge table that carries only compact keys. A
list is identified by its owner key plus a 64-bit hash of its contents, so the
aggregated result can be joined back to every catalogue row holding that list
(repeated rows included) without shipping the list itself through the shuffle.

Listed keys are skewed: one popular product appears in a large share of all
lists. Price statistics are therefore pre-aggregated to one row per product key
before the join, and the join is left to adaptive execution, which broadcasts
the price side when its measured size is small and otherwise splits the hot
edge partition (skew join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions.nested import list_size_or_null, map_list
from shelfwise.session import checkpointed


def page_rank(product: DataFrame, relation: str = "also_viewed", follow: float = 0.85,
              tolerance: float = 0.004) -> DataFrame:
    """How often a shopper who keeps following ``relation`` links comes across each
    product, listed keys without a catalogue row included.

    The shopper follows a link with probability ``follow`` and otherwise, or where
    no link leads on, goes to any product. Both kinds of jump reach all products
    alike, so scores are proportional to the visits of shoppers who start once
    at every product and leave for good at their first jump. Those visits are
    added up step by step until the steps to come add less than ``tolerance`` of
    every product's own score. If no product's visits shrank by less than a factor
    from one step to the next, none will later, so they end as a geometric series and
    the number of steps does not grow with the catalogue. Where visits swing between
    products for ever, the bound on all visits to come ends the steps instead. One
    running total is written to the checkpoint folder after each step.
    """
    listed = product.select("asin", F.explode(map_list("related", relation)).alias("target"))
    links = listed.where("target IS NOT NULL AND target <> asin").distinct()
    n_out = links.groupBy("asin").agg(F.count(F.lit(1)).alias("n_out"))
    links = checkpointed(links.join(n_out, "asin"))
    nodes = product.select("asin", F.lit(True).alias("in_catalog")).unionByName(
        listed.where("target IS NOT NULL").select(
            F.col("target").alias("asin"), F.lit(False).alias("in_catalog")))
    nodes = checkpointed(nodes.groupBy("asin").agg(F.max("in_catalog").alias("in_catalog")))

    visits = nodes.select("asin", F.lit(1.0).alias("visits"), F.lit(1.0).alias("step"))
    while True:
        following = links.join(visits.where("step > 0").select("asin", "step"), "asin").groupBy(F.col("target").alias("asin")).agg(
            (F.sum(F.col("step") / F.col("n_out")) * follow).alias("next"))
        following = visits.join(following, "asin", "left").withColumn("next", F.coalesce("next", F.lit(0.0)))
        visits = checkpointed(following.select(
            "asin", (F.col("visits") + F.col("next")).alias("visits"), F.col("next").alias("step"),
            F.coalesce(F.try_divide("next", "step"), F.lit(0.0)).alias("factor")))
        last = visits.agg(F.max("factor").alias("factor"), F.max(F.col("step") / F.col("visits")).alias("share"),
                          F.sum("step").alias("total")).first()
        factor, share, total = (last[c] or 0.0 for c in ("factor", "share", "total"))
        # No later step has more visits than ``follow`` times the one before, and
        # every product has at least the one visit it started with.
        if (factor < 1 and share * factor / (1 - factor) <= tolerance) or total * follow / (1 - follow) <= tolerance:
            break
    everywhere = visits.agg(F.sum("visits").alias("all_visits"))
    return visits.join(nodes, "asin").crossJoin(F.broadcast(everywhere)).select(
        "asin", (F.col("visits") / F.col("all_visits")).alias("score"), "in_catalog")


def price_stats(product: DataFrame, key: str = "asin", price: str = "price") -> DataFrame:
    """Per product key: sum, count, and minimum of its non-NULL prices over all
    rows with that key (repeated rows count each time)."""
    return product.where(F.col(price).isNotNull()).groupBy(key).agg(
        F.sum(price).alias("price_sum"),
        F.count(price).alias("price_n"),
        F.min(price).alias("price_min"),
    )


def list_id(owner: str, lst: str) -> F.Column:
    """Compact identity of a list within its owner's rows."""
    return F.xxhash64(F.col(owner), F.col(lst))


def neighbour_mean_price(lists: DataFrame, prices: DataFrame, group: list[str],
                         lst: str = "L") -> DataFrame:
    """Mean price over all pairs (list element, priced row with that key).

    ``lists`` has the ``group`` columns and a list column ``lst``; the result has
    one row per distinct ``group`` with ``mean_price`` (NULL when no element has
    a priced row). Repeats in a list and repeated priced rows each count.

    Repeated list rows would scale numerator and denominator alike, so each
    list is kept once before it is exploded: the partial aggregation folds
    copies on each partition, and a row copied many times does not multiply
    the edges that reach the join.
    """
    distinct = lists.where(F.array_size(lst) > 0).groupBy(*group).agg(
        F.any_value(lst).alias(lst))
    edges = distinct.select(*group, F.explode(lst).alias("target"))
    p = prices.select(F.col("asin").alias("target"), "price_sum", "price_n")
    return edges.join(p, "target", "inner").groupBy(*group).agg(
        (F.sum("price_sum") / F.sum("price_n")).alias("mean_price"))


def related_price_features(product: DataFrame, relation: str = "also_viewed") -> DataFrame:
    """Per catalogue row: ``countAlsoViewed`` (list length, NULL never 0) and
    ``meanPriceAlsoViewed`` over the list stored under ``relation``."""
    rows = product.select("asin", map_list("related", relation).alias("L"))
    rows = rows.withColumn("lid", list_id("asin", "L"))
    means = neighbour_mean_price(rows, price_stats(product), ["asin", "lid"])
    return rows.join(means, ["asin", "lid"], "left").select(
        "asin",
        list_size_or_null("L").cast("int").alias("countAlsoViewed"),
        F.col("mean_price").alias("meanPriceAlsoViewed"),
    )


def related_price_by_relation(product: DataFrame) -> DataFrame:
    """Per catalogue row and relation with a non-empty list: list length and
    mean price of the listed products."""
    rows = product.select("asin", F.explode("related").alias("relation", "L")).where(
        F.array_size("L") > 0)
    rows = rows.withColumn("lid", list_id("asin", "L"))
    means = neighbour_mean_price(rows, price_stats(product), ["asin", "relation", "lid"])
    return rows.join(means, ["asin", "relation", "lid"], "left").select(
        "asin", "relation",
        F.array_size("L").cast("int").alias("n_related"),
        "mean_price",
    )


def related_edges(product: DataFrame) -> DataFrame:
    """One row per element of every relation list: relation, 1-based position, target."""
    rel = product.select("asin", F.explode("related").alias("relation", "L"))
    return rel.select("asin", "relation", F.posexplode("L").alias("p0", "target")).select(
        "asin", "relation", (F.col("p0") + 1).cast("int").alias("pos"), "target")


def also_viewed_edges(product: DataFrame, relation: str = "also_viewed") -> DataFrame:
    """Each listed key joined to every priced catalogue row with that key."""
    edges = product.select(
        "asin", F.explode(map_list("related", relation)).alias("target"))
    priced = product.where(F.col("price").isNotNull()).select(
        F.col("asin").alias("target"), F.col("price").alias("target_price"))
    return edges.join(priced, "target", "inner").select("asin", "target", "target_price")


def distinct_links(product: DataFrame, relation: str = "also_viewed") -> DataFrame:
    """Distinct ``(asin, target)`` pairs of a relation, self references left out."""
    edges = product.select(
        "asin", F.explode(map_list("related", relation)).alias("target"))
    return edges.where(F.col("target") != F.col("asin")).distinct()


def in_degree_top(product: DataFrame, k: int = 20, relation: str = "also_viewed") -> DataFrame:
    """The ``k`` listed keys named by the most distinct listing products."""
    deg = distinct_links(product, relation).groupBy("target").agg(
        F.count(F.lit(1)).alias("in_degree"))
    top = deg.orderBy(F.col("in_degree").desc(), F.col("target").asc()).limit(k)
    # The top table has at most k rows, so broadcasting it is bounded by k.
    catalogued = product.select(F.col("asin").alias("target")).join(
        F.broadcast(top.select("target")), "target", "left_semi").distinct()
    ranked = top.withColumn(
        "rank", F.row_number().over(
            Window.orderBy(F.col("in_degree").desc(), F.col("target").asc())).cast("int"))
    return ranked.join(
        F.broadcast(catalogued.withColumn("in_catalog", F.lit(True))), "target", "left"
    ).select("rank", "target", "in_degree",
             F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))


def mutual_pairs(product: DataFrame, relation: str = "also_viewed") -> DataFrame:
    """Unordered pairs ``a < b`` where each lists the other.

    Each distinct directed link is mapped to its unordered pair; a pair seen in
    both directions has exactly two links. No self-join is needed, and no pair
    group holds more than two rows, whatever the popularity of a key.
    """
    links = distinct_links(product, relation)
    pairs = links.select(
        F.least("asin", "target").alias("asin_a"),
        F.greatest("asin", "target").alias("asin_b"),
    )
    return pairs.groupBy("asin_a", "asin_b").count().where(F.col("count") == 2).select(
        "asin_a", "asin_b")


def bundle_price(product: DataFrame, relation: str = "bought_together") -> DataFrame:
    """Per priced catalogue row with a non-empty ``relation`` list: distinct
    other members, how many are priced, and own price plus each priced
    member's smallest price."""
    rows = product.where(F.col("price").isNotNull()).select(
        "asin", "price", map_list("related", relation).alias("L")).where(F.col("L").isNotNull())
    rows = rows.withColumn(
        "members", F.array_distinct(F.filter("L", lambda x: x != F.col("asin")))
    ).withColumn("lid", list_id("asin", "members"))
    member_rows = rows.select("asin", "lid", "members").distinct().select(
        "asin", "lid", F.explode("members").alias("target"))
    mins = price_stats(product).select(F.col("asin").alias("target"), "price_min")
    sums = member_rows.join(mins, "target", "inner").groupBy("asin", "lid").agg(
        F.count(F.lit(1)).alias("n_priced"), F.sum("price_min").alias("member_sum"))
    return rows.join(sums, ["asin", "lid"], "left").select(
        "asin",
        F.array_size("members").cast("int").alias("n_members"),
        F.coalesce("n_priced", F.lit(0)).cast("int").alias("n_priced"),
        (F.col("price") + F.coalesce("member_sum", F.lit(0.0))).alias("bundle_price"),
    )
