"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokenize(col: Column | str) -> Column:
    """Lower-case, then split at every single space (U+0020).

    Empty tokens are kept (a double space gives one, a leading or trailing
    space gives an empty first or last token); tabs and punctuation stay inside
    tokens. NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split(F.lower(c), " ", -1)


def word_count(col: Column | str) -> Column:
    """Number of maximal runs of characters other than space, tab, CR and LF;
    0 for '' and NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.regexp_count(c, F.lit("[^ \\t\\r\\n]+")), F.lit(0))
