"""Calendar helpers on Unix seconds that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(seconds: Column | str) -> Column:
    """UTC calendar date of a count of seconds since 1970-01-01 00:00 UTC."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(c / F.lit(86400)).cast("int"))


def review_time_text(seconds: Column | str) -> Column:
    """The review date written as ``MM D, YYYY``: two-digit month, unpadded day."""
    d = utc_date(seconds)
    return F.format_string("%02d %d, %04d", F.month(d), F.dayofmonth(d), F.year(d))
