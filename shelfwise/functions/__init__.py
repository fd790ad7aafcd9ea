"""Column expressions built only from Spark SQL built-ins (no Python UDFs)."""

from shelfwise.functions.nested import (
    first_map_entry, first_nested, list_size_or_null, map_list)
from shelfwise.functions.stats import (
    column_mean, column_variance, distinct_count, match_count, null_count, row_count, summary_aggs)
from shelfwise.functions.text import tokenize, word_count
from shelfwise.functions.dates import review_time_text, utc_date

__all__ = ["first_map_entry", "first_nested", "list_size_or_null", "map_list",
           "column_mean", "column_variance", "distinct_count", "match_count", "null_count",
           "row_count", "summary_aggs", "tokenize", "word_count", "review_time_text", "utc_date"]
