"""Prepare a text corpus for training: from raw documents to packed token ids.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the stage
before it kept, and is written as Parquet before the next one reads it. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontaminate import decontaminate
from shelfwise.llm.language import UNKNOWN, fit_language_filter, identify_languages
from shelfwise.llm.mixing import mix
from shelfwise.llm.near_duplicates import drop_near_duplicates
from shelfwise.llm.token_files import read_token_files, write_token_files
from shelfwise.llm.tokenizing import tokenizer_file
from shelfwise.session import run_folder
from shelfwise.sources.sinks import write_version


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language of the corpus.

    Those without text or letters go, and so do longer ones that have nothing in
    common with any language named in ``lang``. A corpus without such names keeps
    every text with a letter.
    """
    model = fit_language_filter(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    column = "language"
    while column in map(str.lower, docs.columns):
        column += "_"
    found = identify_languages(docs, model, column)
    return found.where((found[column]["name"] != UNKNOWN) & ~found[column]["foreign"]).drop(column)


def deduplicated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontaminate(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mixed documents, listed by document."""
    folder = run_folder(spark, "corpus_token_files", data_dir)
    return read_token_files(spark, write_token_files(docs, folder, tokenizer_file()))


STAGES = [
    ("language", identified),
    ("near duplicates", deduplicated),
    ("decontamination", decontaminated),
    ("mixing", mixed),
    ("token files", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = f"{run_folder(spark, 'corpus_pipeline', data_dir)}/{name.replace(' ', '_')}"
        docs = spark.read.parquet(write_version(spark, stage(spark, docs, data_dir), folder, keep=2))
    return docs
