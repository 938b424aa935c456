"""Boolean check expressions.

Every check is a plain Spark expression, so it stays inside whole-stage
codegen and lets Catalyst push filters on it down to the scan.  NULL input
gives a NULL flag for range and levels checks (comparison with NULL is
unknown); the missing check is never NULL.  Spark orders NaN above every
number, so NaN passes a lower bound and fails an upper bound.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_range(value: Column, lower: float | None = None, upper: float | None = None) -> Column:
    """``lower <= value <= upper`` with either bound optional; both inclusive.

    Reversed bounds fail every non-NULL value.  At least one bound is needed.
    """
    if lower is None and upper is None:
        raise ValueError("a range check needs at least one bound")
    if lower is not None and upper is not None:
        return value.between(F.lit(lower), F.lit(upper))
    if lower is not None:
        return value >= F.lit(lower)
    return value <= F.lit(upper)


def clean_levels(levels: Iterable[str | None] | None) -> list[str]:
    """Allowed values as a list of strings, with None entries dropped."""
    if levels is None:
        return []
    if isinstance(levels, str):
        return [levels]
    return [v for v in levels if v is not None]


def in_levels(value: Column, levels: Iterable[str | None] | None) -> Column:
    """Exact, case-sensitive membership; NULL for a NULL value.

    An empty list gives false for every non-NULL value (and still NULL for
    NULL), whatever the session's ANSI setting.
    """
    allowed = clean_levels(levels)
    if not allowed:
        return F.when(value.isNotNull(), F.lit(False))
    return value.isin(allowed)


def is_missing(value: Column) -> Column:
    """True exactly where the value is NULL; never NULL itself."""
    return value.isNull()


def is_nan_safe(value: Column) -> Column:
    """True for NaN, false otherwise (including NULL); works on any numeric type."""
    return F.coalesce(F.isnan(value), F.lit(False))


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` is true (NULL counts as not true)."""
    return F.count(F.when(condition, F.lit(1)))
