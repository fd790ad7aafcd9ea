"""Shared plumbing of the jobs: saving results and returning what was saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import run_folder
from shelfwise.sources.sinks import read_report, save_report, write_version


def saved_report(spark: SparkSession, data_dir: str, name: str, report: DataFrame,
                 job: str = "reports") -> DataFrame:
    """Save a one-record report under ``name`` and return the saved record."""
    path = f"{run_folder(spark, job, data_dir)}/{name}"
    save_report(spark, report, path)
    return read_report(spark, path)


def saved_table(spark: SparkSession, data_dir: str, name: str, table: DataFrame,
                job: str = "tables", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``table`` as a new version under ``name`` and return it as stored."""
    path = f"{run_folder(spark, job, data_dir)}/{name}"
    return spark.read.parquet(write_version(spark, table, path, partition_by=partition_by))


def split_by_reason(spark: SparkSession, data_dir: str, name: str, tagged: DataFrame) -> DataFrame:
    """Store rows tagged with a failure ``reason`` (NULL: none) in one pass, apart by
    whether they failed, and return the failing ones as stored."""
    path = f"{run_folder(spark, 'validation', data_dir)}/{name}_checked"
    apart = tagged.withColumn("quarantined", F.col("reason").isNotNull())
    stored = write_version(spark, apart, path, partition_by=["quarantined"], rebalance=False)
    return spark.read.schema(apart.schema).parquet(stored).where("quarantined").drop("quarantined")
