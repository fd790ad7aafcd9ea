"""Accessors for nested arrays and maps.

All of them return NULL rather than raising on missing levels, so they are safe
under ANSI mode, where plain indexing of an empty array fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_nested(col: Column | str) -> Column:
    """First name of the first path of a list of paths.

    NULL when the list is NULL or empty, the first path is NULL or empty, or
    its first name is NULL or ''. Later paths are never consulted.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.get(F.get(c, 0), 0), F.lit(""))


def first_map_entry(col: Column | str) -> Column:
    """``(key, value)`` struct of a map's first entry in stored order.

    NULL for a NULL or empty map. Map order is the order the entries were
    written in, which is how a "best" entry is encoded in the catalogue.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.get(F.map_entries(c), 0)


def map_list(col: Column | str, key: str) -> Column:
    """The list stored under ``key``; NULL when the map or key is missing or
    the list is NULL or empty."""
    c = F.col(col) if isinstance(col, str) else col
    value = F.try_element_at(c, F.lit(key))
    return F.when(F.array_size(value) > 0, value)


def list_size_or_null(col: Column | str) -> Column:
    """Length of a list, NULL (never 0) when the list is NULL or empty."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.array_size(c), F.lit(0))
