"""Review-level operators: top-k per product, arrival-order lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions.dates import utc_date


def top_helpful(review: DataFrame, k: int = 3) -> DataFrame:
    """Per product, its ``k`` most helpful distinct reviews.

    Order: helpful votes descending, then total votes, review time and reviewer
    ascending. Copies of one review collapse to one, even when one review is
    copied many times over:

    1. Narrow tuples (product, ordering keys, 64-bit row hash) are made
       distinct; the partial aggregation folds copies on each partition, so
       only small rows are shuffled.
    2. The best ``k`` tuples per product are kept; Spark applies that rank
       filter on each partition before the shuffle.
    3. Full rows of the kept tuples are fetched with a semi-join, deduplicated
       (copies fold map-side again) and ranked.

    A hash collision can only add a candidate row, never lose one, because the
    final step compares whole rows.
    """
    h = F.col("helpful")
    rows = review.where(F.size(h) == 2).withColumn("helpful_votes", F.get(h, 0)).withColumn(
        "total_votes", F.get(h, 1))
    rows = rows.withColumn("_h", F.xxhash64(*[F.col(c) for c in review.columns]))
    keys = [F.col("helpful_votes").desc(), F.col("total_votes").asc(),
            F.col("unixReviewTime").asc(), F.col("reviewerID").asc()]
    narrow = rows.select("asin", "helpful_votes", "total_votes", "unixReviewTime",
                         "reviewerID", "_h").distinct()
    best = narrow.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("asin").orderBy(*keys, F.col("_h")))
    ).where(F.col("_rn") <= k).select("asin", "_h")
    # The semi-join's hot keys (a review copied many times) may be split by
    # adaptive skew handling; deduplicating in a separate aggregate keeps that
    # possible and folds the copies map-side before its own shuffle.
    candidates = rows.join(best, ["asin", "_h"], "left_semi").drop("_h").dropDuplicates()
    by_product = Window.partitionBy("asin").orderBy(*keys)
    ranked = candidates.withColumn("rank", F.row_number().over(by_product)).where(F.col("rank") <= k)
    return ranked.select("asin", F.col("rank").cast("int").alias("rank"), "reviewerID",
                         "helpful_votes", "total_votes", "overall", "unixReviewTime")


#: Input files whose positions are broadcast; with more, they are joined by shuffle.
MAX_BROADCAST_FILES = 100_000


def late_reviews(review: DataFrame, threshold_days: int = 30, neighbours: int = 21,
                 block_bits: int = 16) -> DataFrame:
    """Reviews dated at least ``threshold_days`` before the time they arrived.

    Arrival order is the order of rows in the input files: files by
    modification time and path, rows by their position in the file, both read
    from Spark's hidden file metadata. The arrival time of a review is
    estimated as the median review day of the ``neighbours`` reviews received
    just before it; the median ignores the odd review dated far off, so one
    stray row does not mark all rows after it as late.

    Reviews are numbered across all files and cut into blocks of
    ``2**block_bits`` numbers, each windowed on its own. The last ``neighbours``
    rows of a block are copied into the next one as context only, so a block's
    first rows see the same predecessors as any other row. How the reviews are
    spread over files therefore changes nothing, and no task holds more than
    one block. The window frame holds at most ``neighbours`` values, so the
    median is taken from a short sorted list.
    """
    w = neighbours
    size = 1 << block_bits
    if size < w:
        raise ValueError("a block must hold at least as many reviews as the median takes")
    rows = review.select(
        "reviewerID", "asin", utc_date("unixReviewTime").alias("review_day"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.row_index").alias("source_row"),
    )
    files = rows.groupBy("_mtime", "source_file").agg((F.max("source_row") + 1).alias("_n"))
    # One row per input file: the window orders files, not reviews.
    earlier = Window.orderBy("_mtime", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("source_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    if len(review.inputFiles()) <= MAX_BROADCAST_FILES:
        files = F.broadcast(files)
    rows = rows.join(files, "source_file").withColumn("_no", F.col("_start") + F.col("source_row"))
    rows = rows.withColumns({"_blk": F.shiftright("_no", block_bits), "_ctx": F.lit(False)})
    context = rows.where(F.pmod("_no", F.lit(size)) >= size - w).withColumns({
        "_blk": F.col("_blk") + 1, "_ctx": F.lit(True)})
    frame = Window.partitionBy("_blk").orderBy("_no").rowsBetween(-w, -1)
    day_no = F.unix_date("review_day")
    recent = F.array_sort(F.collect_list(day_no).over(frame))
    n = F.size("_recent")
    middle = (F.get("_recent", F.floor((n - 1) / 2).cast("int"))
              + F.get("_recent", F.floor(n / 2).cast("int"))) / 2
    scored = rows.unionByName(context).withColumn(
        "_recent", recent).withColumn("_arrival", F.when(n > 0, middle))
    days_late = F.floor(F.col("_arrival") - day_no)
    return scored.where(~F.col("_ctx") & (days_late >= threshold_days)).select(
        "reviewerID", "asin", "review_day",
        F.date_from_unix_date(F.floor("_arrival").cast("int")).alias("arrival_day"),
        days_late.cast("int").alias("days_late"),
        "source_file", "source_row",
    )
