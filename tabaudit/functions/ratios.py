"""Ratios with explicit zero-denominator policies.

Plain division either raises (ANSI mode) or depends on the session, so both
policies are written with ``try_divide`` and ``when`` and behave the same
under any setting:

* ``"null"``: ``x / 0`` is NULL (the SQL convention).
* ``"inf"``: ``x / 0`` is +infinity for positive ``x`` and -infinity for
  negative ``x`` (the pandas convention); ``0 / 0`` is NULL.

Either way a NULL operand gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_POLICIES = ("null", "inf")


def ratio(numerator: Column, denominator: Column, on_zero: str = "null") -> Column:
    """``numerator / denominator`` as a double under the chosen zero policy."""
    if on_zero not in ZERO_POLICIES:
        raise ValueError(f"on_zero must be one of {ZERO_POLICIES}, not {on_zero!r}")
    quotient = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    if on_zero == "null":
        return quotient
    return (
        F.when((denominator == 0) & (numerator > 0), F.lit(float("inf")))
        .when((denominator == 0) & (numerator < 0), F.lit(float("-inf")))
        .otherwise(quotient)
    )


def share(part: Column, whole: Column) -> Column:
    """A fraction ``part / whole``; NULL when ``whole`` is 0 or NULL."""
    return ratio(part, whole, on_zero="null")
