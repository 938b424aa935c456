"""Row-level validation: append one boolean flag per check, never drop a row.

A check is a small immutable description (:class:`RangeCheck`,
:class:`LevelsCheck`, :class:`MissingCheck`).  :func:`apply_checks` turns a
list of them into **one** projection, so any number of checks costs a single
pass with no shuffle.  A check that does not fit the table (unknown column,
range on text, levels on a number, no bound) is reported and skipped, or
raises with ``strict=True``; a missing check on a column that does not exist
always raises.  The decision is made from the schema alone, before any job
runs.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabaudit.functions.columns import column, field_type, is_numeric_type, is_string_type
from tabaudit.functions.predicates import in_levels, in_range, is_missing

log = logging.getLogger(__name__)


class CheckError(ValueError):
    """A check that cannot be applied to the table it was given."""


@dataclass(frozen=True)
class RangeCheck:
    """``lower <= column <= upper``; either bound may be left out."""

    column: str
    lower: float | None = None
    upper: float | None = None
    name: str | None = None

    def flag_name(self) -> str:
        return self.name or f"{self.column}_in_range"

    def problem(self, df: DataFrame) -> str | None:
        dt = field_type(df, self.column)
        if dt is None:
            return "unknown_column"
        if not is_numeric_type(dt):
            return "not_numeric"
        if self.lower is None and self.upper is None:
            return "no_bound"
        return None

    def expr(self) -> Column:
        return in_range(column(self.column), self.lower, self.upper)


@dataclass(frozen=True)
class LevelsCheck:
    """Exact membership of a string column in a list of allowed values."""

    column: str
    levels: tuple[str, ...] | None = field(default=())
    name: str | None = None

    def flag_name(self) -> str:
        return self.name or f"{self.column}_in_levels"

    def problem(self, df: DataFrame) -> str | None:
        dt = field_type(df, self.column)
        if dt is None:
            return "unknown_column"
        if not is_string_type(dt):
            return "not_string"
        if self.levels is None:
            return "no_levels"
        return None

    def expr(self) -> Column:
        return in_levels(column(self.column), self.levels)


@dataclass(frozen=True)
class MissingCheck:
    """Whether a value of any type is NULL."""

    column: str
    name: str | None = None

    def flag_name(self) -> str:
        return self.name or f"{self.column}_is_missing"

    def problem(self, df: DataFrame) -> str | None:
        if field_type(df, self.column) is None:
            # Any column can be missing-checked, so only a wrong name is left:
            # that is a mistake in the job, not a misfit, and always raises.
            raise CheckError(f"missing check on unknown column {self.column!r}")
        return None

    def expr(self) -> Column:
        return is_missing(column(self.column))


Check = RangeCheck | LevelsCheck | MissingCheck


def check_flags(df: DataFrame, checks: Iterable[Check], strict: bool = False) -> dict[str, Column]:
    """Flag expressions of the applicable checks, keyed by flag name, in order.

    Inapplicable checks are logged and skipped, or raise :class:`CheckError`
    when ``strict``.  A later check with the same flag name replaces the
    earlier one, as re-running a check does.
    """
    flags: dict[str, Column] = {}
    for check in checks:
        problem = check.problem(df)
        if problem is not None:
            msg = f"{type(check).__name__} on column {check.column!r} skipped: {problem}"
            if strict:
                raise CheckError(msg)
            log.warning(msg)
            continue
        flags[check.flag_name()] = check.expr()
    return flags


def apply_checks(df: DataFrame, checks: Iterable[Check], strict: bool = False) -> DataFrame:
    """Append the flags of all applicable checks in one projection."""
    flags = check_flags(df, checks, strict=strict)
    if not flags:
        return df
    return df.withColumns(flags)


def flag_range(df, col_name, lower=None, upper=None, name=None, strict=False) -> DataFrame:
    """Append ``{col}_in_range``; NULL for NULL values."""
    return apply_checks(df, [RangeCheck(col_name, lower, upper, name)], strict=strict)


def flag_levels(df, col_name, levels, name=None, strict=False) -> DataFrame:
    """Append ``{col}_in_levels``; NULL for NULL values."""
    lv = None if levels is None else tuple(levels) if not isinstance(levels, str) else (levels,)
    return apply_checks(df, [LevelsCheck(col_name, lv, name)], strict=strict)


def flag_missing(df, col_name, name=None, strict=False) -> DataFrame:
    """Append ``{col}_is_missing``; never NULL."""
    return apply_checks(df, [MissingCheck(col_name, name)], strict=strict)


def outcome(flag: Column, value: Column | None = None) -> Column:
    """Name the outcome of a check: ``missing``, ``pass`` or ``fail``.

    A row is ``missing`` when ``value`` (if given) is NULL or the flag is NULL.
    """
    undecided = flag.isNull() if value is None else (value.isNull() | flag.isNull())
    return F.when(undecided, F.lit("missing")).when(flag, F.lit("pass")).otherwise(F.lit("fail"))


def sample_outcomes(
    df: DataFrame,
    outcome_col: Column,
    order_by: Sequence[Column],
    n: int = 2,
    outcome_name: str = "outcome",
) -> DataFrame:
    """Up to ``n`` example rows per outcome, the first ones by ``order_by``.

    One scan and one window.  Spark plans ``row_number() <= n`` as a window
    group limit that keeps only ``n`` rows per outcome in each task before the
    shuffle, so a large outcome never lands whole in one task.
    """
    w = Window.partitionBy(outcome_name).orderBy(*order_by)
    return (
        df.withColumn(outcome_name, outcome_col)
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= n)
        .drop("_rank")
    )


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    if not parts:
        raise ValueError("nothing to concatenate")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
