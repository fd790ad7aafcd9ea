"""Caching of a group of tables for one phase of work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.storagelevel import StorageLevel


def cache_group(tables: dict[str, DataFrame], active: set[str],
                level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> dict[str, DataFrame]:
    """Persist the tables named in ``active`` and release the others.

    Persisting is lazy: blocks are filled by the first job that reads them.
    The storage level spills to disk, so a phase larger than memory still runs.
    """
    for name, df in tables.items():
        if name in active:
            if not df.is_cached:
                df.persist(level)
        elif df.is_cached:
            df.unpersist()
    return tables
