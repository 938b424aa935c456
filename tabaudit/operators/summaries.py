"""Table profiles: extrema, frequency tables, missing-value and distinct counts.

Every summary is a single aggregate over one scan.  Grouped summaries rely on
Spark's partial (map-side) aggregation, so a hot group key is collapsed in
each task before the shuffle and never lands whole in one task.  Results stay
lazy DataFrames; exporting to pandas is a separate, capped step
(:func:`tabaudit.sources.pandas_io.to_pandas`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabaudit.functions.columns import (
    INTEGRAL_TYPES,
    column,
    field_type,
    is_floating_type,
    is_numeric_type,
    numeric_columns,
    quote,
)
from tabaudit.functions.predicates import count_where, is_nan_safe


class SummaryError(ValueError):
    """A summary requested on columns it cannot describe."""


def _keys(by: str | Sequence[str] | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def extrema(df: DataFrame, columns: str | Sequence[str] | None = None, by: str | Sequence[str] | None = None) -> DataFrame:
    """``{c}_min`` and ``{c}_max`` for each numeric column, optionally per group.

    ``columns`` defaults to every numeric column in schema order (a numeric
    group key included).  NULLs are skipped; an all-NULL group gives NULL;
    NaN is larger than every number.  NULL keys form a group of their own.
    """
    names = numeric_columns(df) if columns is None else _keys(columns)
    if not names:
        raise SummaryError("no numeric column to summarize")
    for n in names:
        if not is_numeric_type(field_type(df, n)):
            raise SummaryError(f"column {n!r} is not numeric")
    aggs = []
    for n in names:
        aggs.append(F.min(column(n)).alias(f"{n}_min"))
        aggs.append(F.max(column(n)).alias(f"{n}_max"))
    keys = _keys(by)
    if keys:
        return df.groupBy(*[column(k) for k in keys]).agg(*aggs)
    return df.agg(*aggs)


def frequencies(df: DataFrame, *cols: str, sort: bool = True) -> DataFrame:
    """``(cols..., count)`` for every observed combination, sorted by the keys.

    NULL is a value of its own and sorts first.
    """
    if not cols:
        raise SummaryError("frequencies need at least one column")
    keys = [column(c) for c in cols]
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    if sort:
        out = out.orderBy(*[column(c).asc_nulls_first() for c in cols])
    return out


def merge_summaries(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner-join two grouped summaries on their keys, NULL keys matching each other.

    The key columns appear once, first, followed by the other columns of
    ``left`` and then of ``right``.
    """
    keys = _keys(on)
    lhs = left.alias("l")
    rhs = right.alias("r")
    cond = None
    for k in keys:
        c = F.col(f"l.{quote(k)}").eqNullSafe(F.col(f"r.{quote(k)}"))
        cond = c if cond is None else cond & c
    joined = lhs.join(rhs, cond, "inner")
    rest_l = [c for c in left.columns if c not in keys]
    rest_r = [c for c in right.columns if c not in keys]
    return joined.select(
        *[F.col(f"l.{quote(k)}").alias(k) for k in keys],
        *[F.col(f"l.{quote(c)}").alias(c) for c in rest_l],
        *[F.col(f"r.{quote(c)}").alias(c) for c in rest_r],
    )


def long_form(row_df: DataFrame, key_name: str, entries: Sequence[tuple[str, dict[str, Column]]]) -> DataFrame:
    """Unpivot per-column results computed in one wide row into one row per column.

    ``entries`` lists, for each output row, its key value and the expressions
    (over ``row_df``) of its value columns.  Uses ``inline`` over an array of
    structs, a single projection with no shuffle.
    """
    structs = [
        F.struct(F.lit(key).alias(key_name), *[expr.alias(name) for name, expr in values.items()])
        for key, values in entries
    ]
    return row_df.select(F.inline(F.array(*structs)))


def missing_report(df: DataFrame, sentinel: float = -200, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: rows, NULLs, sentinel codes, NaN and the missing share.

    One aggregate pass computes all counts; the single result row is then
    unpivoted.  ``missing_share`` counts NULL and sentinel values, not NaN.
    """
    names = numeric_columns(df) if columns is None else list(columns)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, n in enumerate(names):
        c = column(n)
        aggs.append(count_where(c.isNull()).alias(f"null_{i}"))
        aggs.append(count_where(c == F.lit(sentinel)).alias(f"sent_{i}"))
        nan = count_where(is_nan_safe(c)) if is_floating_type(field_type(df, n)) else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"nan_{i}"))
    counts = df.agg(*aggs)
    entries = []
    for i, n in enumerate(names):
        n_null, n_sent = F.col(f"null_{i}"), F.col(f"sent_{i}")
        entries.append(
            (
                n,
                {
                    "n_rows": F.col("n_rows"),
                    "n_null": n_null,
                    "n_sentinel": n_sent,
                    "n_nan": F.col(f"nan_{i}"),
                    "missing_share": F.try_divide((n_null + n_sent).cast("double"), F.col("n_rows").cast("double")),
                },
            )
        )
    return long_form(counts, "column_name", entries)


def _sketch_key(df: DataFrame, name: str) -> Column:
    """The column in a form the HLL sketch accepts, one value per distinct value."""
    dt = field_type(df, name)
    c = column(name)
    if isinstance(dt, INTEGRAL_TYPES):
        return c.cast("bigint")
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(dt, (T.StringType, T.BinaryType)):
        return c
    # Floating and other values by their exact text form (NaN is one value).
    return c.cast("string")


def approx_distinct(df: DataFrame, lg_config_k: int = 14, exact_below: int = 1000) -> DataFrame:
    """Estimated number of distinct non-NULL values of every column.

    One aggregate pass builds a HyperLogLog sketch per column (``2**14``
    buckets: about 0.8% relative standard error, a few kilobytes per column
    and task, merged after the partial aggregation).  Columns whose estimate
    is at most ``2 * exact_below`` are then counted exactly in one more job:
    their values are stacked into typed ``(column, value)`` pairs and
    de-duplicated with partial aggregation, a tiny shuffle.  So small
    cardinalities are exact and large ones cost no shuffle of values at all.
    NaN counts as one value; text compares exactly.
    """
    names = df.columns
    sketches = df.agg(
        *[
            F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_key(df, n), lg_config_k)).alias(f"e{i}")
            for i, n in enumerate(names)
        ]
    )
    row = sketches.first()
    small = [n for i, n in enumerate(names) if row[f"e{i}"] <= 2 * exact_below]
    large = [(i, n) for i, n in enumerate(names) if n not in small]
    parts = []
    if small:
        parts.append(_exact_distinct(df, small))
    if large:
        # The estimates are already on the driver: one number per column.
        parts.append(
            df.sparkSession.createDataFrame(
                [(n, float(row[f"e{i}"])) for i, n in large], "column_name string, approx_distinct double"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _exact_distinct(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Exact distinct non-NULL counts of several columns in one shuffle."""
    slots = []
    for i, n in enumerate(names):
        dt = field_type(df, n)
        c = column(n)
        whole = c.cast("bigint") if isinstance(dt, INTEGRAL_TYPES) else F.lit(None).cast("bigint")
        real = c.cast("double") if is_floating_type(dt) else F.lit(None).cast("double")
        if isinstance(dt, T.TimestampType):
            whole = F.unix_micros(c)  # local times repeat when clocks go back
        text = c.cast("string") if not is_numeric_type(dt) and not isinstance(dt, T.TimestampType) else F.lit(None).cast("string")
        slots.append(F.struct(F.lit(i).alias("i"), whole.alias("l"), real.alias("d"), text.alias("s")))
    pairs = (
        df.select(F.explode(F.array(*slots)).alias("p"))
        .select("p.*")
        .filter(F.col("l").isNotNull() | F.col("d").isNotNull() | F.col("s").isNotNull())
    )
    counts = pairs.distinct().groupBy("i").agg(F.count(F.lit(1)).cast("double").alias("n"))
    index = df.sparkSession.createDataFrame(list(enumerate(names)), "i int, column_name string")
    return index.join(counts, "i", "left").select(
        "column_name", F.coalesce(F.col("n"), F.lit(0.0)).alias("approx_distinct")
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = (0.05, 0.5, 0.95),
    accuracy: int = 1_000,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Approximate percentiles of each column, NULL and NaN left out.

    ``percentile_approx`` keeps a bounded-size sketch per column and task and
    merges them, so the rank error is at most ``n / accuracy``; all columns
    share one aggregate pass.  ``n_values`` is the exact count of values used.
    """
    labels = list(names) if names is not None else [f"p{int(round(p * 100)):02d}" for p in probabilities]
    aggs = []
    for i, n in enumerate(columns):
        c = column(n)
        usable = F.when(~is_nan_safe(c), c).cast("double")
        aggs.append(F.count(usable).alias(f"n_{i}"))
        aggs.append(F.percentile_approx(usable, list(probabilities), accuracy).alias(f"q_{i}"))
    row = df.agg(*aggs)
    entries = []
    for i, n in enumerate(columns):
        values: dict[str, Column] = {"n_values": F.col(f"n_{i}")}
        for j, label in enumerate(labels):
            values[label] = F.col(f"q_{i}")[j].cast("double")
        entries.append((n, values))
    return long_form(row, "column_name", entries)


def flag_counts(df: DataFrame, flags: dict[str, Column], by: Sequence[str] = ()) -> DataFrame:
    """True, false and NULL counts of each flag expression, optionally per group.

    One aggregate pass computes all counts; the result has one row per group
    and flag: ``(by..., check_name, n_true, n_false, n_null)``.
    """
    aggs = []
    for i, expr in enumerate(flags.values()):
        aggs.append(count_where(expr).alias(f"t{i}"))
        aggs.append(count_where(~expr).alias(f"f{i}"))
        aggs.append(count_where(expr.isNull()).alias(f"n{i}"))
    keys = [column(k) for k in by]
    wide = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.col(f"t{i}").alias("n_true"),
            F.col(f"f{i}").alias("n_false"),
            F.col(f"n{i}").alias("n_null"),
        )
        for i, name in enumerate(flags)
    ]
    return wide.select(*[column(k) for k in by], F.inline(F.array(*structs)))
