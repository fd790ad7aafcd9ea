"""Token counts of documents with a cache that lasts from run to run.

Counts are stored under the digest of the text and, as the folder name, the
digest of the tokenizer file. A run joins its texts' digests to the stored
counts, encodes only the distinct texts that are not there, and appends them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tokenizing import encoder, tokenizer_file, tokenizer_version
from shelfwise.session import checkpointed, run_folder
from shelfwise.sources.sinks import is_directory

_CACHE = "digest binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's ``text``.

    ``tokenizer`` is the content of a ``tokenizers`` file, ``cache`` a folder that
    all machines share. NULL counts as the empty text; that is all the
    normalising there is, since any other could change a count. Repeated texts are
    encoded once. Other columns are ignored. Two runs at the same time may both
    append a count, which does no harm.
    """
    spark = docs.sparkSession
    folder = f"{cache.rstrip('/')}/{tokenizer_version(tokenizer)}"
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                       F.unhex(F.sha2(text, 256)).alias("digest"))
    seen = checkpointed(rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"))

    def stored() -> DataFrame:
        if not is_directory(spark, folder):
            return spark.createDataFrame([], _CACHE)
        return spark.read.schema(_CACHE).parquet(folder)

    misses = checkpointed(seen.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
                          .join(stored(), "digest", "left_anti").select("digest", "doc_id"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        for batch in batches:
            counts = [n for _, n in coder.encode(batch.column(1), with_ids=False)]
            if counts:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(counts))],
                                                 names=["digest", "n_tokens"])

    # A first run misses nearly every text, a later one few: Spark picks the join by
    # the measured size of the misses.
    if not misses.isEmpty():
        # Of rows that repeat both id and text, each is encoded; their counts agree.
        wanted = misses.select(F.col("doc_id").alias("first"), F.col("digest").alias("wanted"))
        texts = rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("first")) & (F.col("digest") == F.col("wanted")),
                          "left_semi")
        texts.select("digest", "text").mapInArrow(count, _CACHE).write.mode("append").parquet(folder)
    counts = stored().groupBy(F.col("digest").alias("d")).agg(F.max("n_tokens").alias("n_tokens"))
    # A struct key has both sides shuffled for this join, so a text with many copies is split.
    return (seen.withColumn("k", F.struct("digest")).join(counts.select(F.struct(F.col("d").alias("digest")).alias("k"), "n_tokens"), "k")
            .select("doc_id", "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Size and token count of every document, and whether it exceeds ``limit`` tokens.

    The cache belongs to the data folder: later runs encode what is new there.
    """
    counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file(),
                          run_folder(spark, "token_counts", data_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
