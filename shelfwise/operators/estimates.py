"""Estimates of missing prices, learned from the other columns of all other rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.linkage import normal_text
from shelfwise.session import checkpointed

#: Parts of the rows; the rows of each are estimated from those of all others.
FOLDS = 5
#: What the price depends on, from the general to the particular. Each level explains what
#: the ones before it leave open.
LEVELS = [["category"], ["pack_size"], ["brand"], ["category", "brand"], ["shop"], ["category", "pack_size"], ["title"]]
#: Rows that speak for "no effect" in every group, so that small groups move little.
CAUTION = 0.7


def known_price(price: Column) -> Column:
    """The price if it is finite and above 0, else NULL."""
    return F.when((price > 0) & (price < float("inf")), price)


def estimated_prices(listings: DataFrame) -> DataFrame:
    """``listing_id``, ``price``, ``estimate`` and ``filled_price`` of every listing.

    Each group of a level multiplies the price by a factor, its mean deviation on a
    logarithmic scale. Listings are dealt into :data:`FOLDS` parts by a hash of their id, and
    every factor is learned once without each part. So no price has a say in its own
    estimate, and the estimates of known prices show how good the others are.

    Estimates stay within the prices that they are learned from. Where all known prices lie
    in one part, its rows get one other listing's price. NULL only if no other listing has a
    known price.
    """
    folds = range(FOLDS)
    price = known_price(F.col("price"))
    rows = listings.select(
        "listing_id", "price", price.alias("known"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("shop", "brand", "category", "pack_size")),
        F.coalesce(normal_text(F.col("title")), F.lit("")).alias("title"), F.pmod(F.xxhash64("listing_id"), F.lit(FOLDS)).alias("fold"))
    known = checkpointed(rows.where("known IS NOT NULL").groupBy("fold").agg(
        F.min("known").alias("low"), F.max("known").alias("high"), F.sum(F.log("known")).alias("total"), F.count("*").alias("n"))).collect()
    if not known:
        return rows.select("listing_id", "price", F.lit(None).cast("double").alias("estimate"), F.lit(None).cast("double").alias("filled_price"))
    others = [[r for r in known if r.fold != fold] for fold in folds]
    mean = [sum(r.total for r in seen) / sum(r.n for r in seen) if seen else None for seen in others]
    own = lambda values: F.get(F.array(*(v if isinstance(v, Column) else F.lit(v).cast("double") for v in values)), F.col("fold"))

    # open_f: what is still unexplained of a known price in the model without part f.
    rows = checkpointed(rows.withColumns({f"open_{f}": F.when(F.col("fold") != f, F.log("known") - F.lit(mean[f])) for f in folds} | {"level": own(mean)}))
    for level in LEVELS:
        factors = rows.groupBy(*level).agg(*(
            F.coalesce(F.sum(f"open_{f}") / (F.count(f"open_{f}") + CAUTION), F.lit(0.0)).alias(f"factor_{f}") for f in folds))
        rows = checkpointed(rows.join(factors, level).withColumns(
            {f"open_{f}": F.col(f"open_{f}") - F.col(f"factor_{f}") for f in folds} | {"level": F.col("level") + own(F.col(f"factor_{f}") for f in folds)}
        ).drop(*(f"factor_{f}" for f in folds)))

    # The known prices of the two smallest ids; one of them is another listing's.
    first = rows.where("known IS NOT NULL").orderBy("listing_id").select("listing_id", "known").limit(2).collect()
    other = F.coalesce(*(F.when(~F.col("listing_id").eqNullSafe(r.listing_id), F.lit(r.known)) for r in first), F.lit(None).cast("double"))
    low, high = (own(pick(getattr(r, end) for r in seen) if seen else None for seen in others) for pick, end in ((min, "low"), (max, "high")))
    estimate = F.when(F.col("level").isNull(), other).otherwise(F.greatest(low, F.least(high, F.exp("level"))))
    return rows.withColumn("estimate", estimate).select("listing_id", "price", "estimate", F.coalesce("known", "estimate").alias("filled_price"))
