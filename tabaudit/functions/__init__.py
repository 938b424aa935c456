"""Column-level building blocks: addressing, check predicates, ratios, time parsing."""

from tabaudit.functions.columns import (
    column,
    field_type,
    is_numeric_type,
    is_string_type,
    numeric_columns,
    quote,
    select_by_type,
    string_columns,
)
from tabaudit.functions.predicates import count_where, in_levels, in_range, is_missing
from tabaudit.functions.ratios import ratio, share

__all__ = [
    "column",
    "count_where",
    "field_type",
    "in_levels",
    "in_range",
    "is_missing",
    "is_numeric_type",
    "is_string_type",
    "numeric_columns",
    "quote",
    "ratio",
    "select_by_type",
    "share",
    "string_columns",
]
