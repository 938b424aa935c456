"""A fluent, immutable wrapper for interactive data checks.

``Audit`` holds a DataFrame and offers the checks and summaries as chained
methods.  Each check returns a **new** ``Audit`` (the wrapped DataFrame is
never changed in place), and ``.df`` hands the DataFrame back for any
further Spark call::

    flagged = (
        Audit.from_csv(spark, "exports/")
        .check_range("T", lower=0, upper=40)
        .check_levels("Date", ["3/10/2021"])
        .check_missing("NMHC(GT)")
        .df
    )

Summaries return lazy DataFrames; pass ``as_pandas=True`` (or call
:func:`tabaudit.sources.to_pandas`) to bring a small result to the driver.
Bad arguments are reported and the table is returned unchanged (checks) or
``None`` (summaries); pass ``strict=True`` to raise instead.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tabaudit.functions.columns import field_type, is_string_type
from tabaudit.operators.checks import CheckError, LevelsCheck, MissingCheck, RangeCheck, apply_checks
from tabaudit.operators.cleaning import nullify_sentinels
from tabaudit.operators.summaries import SummaryError, extrema, frequencies
from tabaudit.sources.csv import read_csv
from tabaudit.sources.pandas_io import from_pandas, to_pandas

log = logging.getLogger(__name__)


class Audit:
    """An immutable DataFrame wrapper with chainable checks and summaries."""

    def __init__(self, dataframe: DataFrame, strict: bool = False):
        self._df = dataframe
        self.strict = strict

    @property
    def df(self) -> DataFrame:
        return self._df

    @classmethod
    def from_csv(cls, spark: SparkSession, path, strict: bool = False, **options) -> Audit:
        """Read CSV with a header and inferred types, dropping an unnamed index column."""
        return cls(read_csv(spark, path, **options), strict=strict)

    @classmethod
    def from_pandas(cls, spark: SparkSession, pdf: pd.DataFrame, strict: bool = False) -> Audit:
        """Load a pandas frame; pandas missing values become NULL."""
        return cls(from_pandas(spark, pdf), strict=strict)

    def _with(self, df: DataFrame) -> Audit:
        return Audit(df, strict=self.strict)

    def transform(self, fn, *args, **kwargs) -> Audit:
        """Apply any ``DataFrame -> DataFrame`` function and keep chaining."""
        return self._with(fn(self._df, *args, **kwargs))

    def clean_sentinels(self, sentinel: float = -200, columns: Iterable[str] | None = None) -> Audit:
        return self._with(nullify_sentinels(self._df, sentinel, columns))

    def check_range(self, col_name: str, lower=None, upper=None, name: str | None = None) -> Audit:
        return self._with(apply_checks(self._df, [RangeCheck(col_name, lower, upper, name)], self.strict))

    def check_levels(self, col_name: str, levels, name: str | None = None) -> Audit:
        lv = None if levels is None else (levels,) if isinstance(levels, str) else tuple(levels)
        return self._with(apply_checks(self._df, [LevelsCheck(col_name, lv, name)], self.strict))

    def check_missing(self, col_name: str, name: str | None = None) -> Audit:
        return self._with(apply_checks(self._df, [MissingCheck(col_name, name)], self.strict))

    def get_min_max(
        self, col_name: str | None = None, group_col: str | None = None, as_pandas: bool = False
    ) -> DataFrame | pd.DataFrame | None:
        """Min and max of one numeric column or all of them, optionally per group.

        ``as_pandas=True`` copies the (row-capped) result to pandas.
        """
        try:
            result = extrema(self._df, col_name, group_col)
        except SummaryError as exc:
            if self.strict:
                raise
            log.warning("min/max skipped: %s", exc)
            return None
        return to_pandas(result) if as_pandas else result

    def get_counts(
        self, col1: str, col2: str | None = None, as_pandas: bool = False
    ) -> DataFrame | pd.DataFrame | None:
        """Sorted frequency table of one or two string columns.

        ``as_pandas=True`` copies the (row-capped) result to pandas.
        """
        cols = [col1] if col2 is None else [col1, col2]
        for c in cols:
            dt = field_type(self._df, c)
            if not is_string_type(dt):
                msg = f"column {c!r} is {'absent' if dt is None else 'not a string column'}"
                if self.strict:
                    raise CheckError(msg)
                log.warning("counts skipped: %s", msg)
                return None
        result = frequencies(self._df, *cols)
        return to_pandas(result) if as_pandas else result
