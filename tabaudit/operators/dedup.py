"""Duplicate handling: exact copies, latest or first delivery per key, versions.

All three are hash aggregates with partial aggregation, so a key repeated a
very large number of times is collapsed inside each task before the shuffle
instead of being sorted whole in one task (as a window would).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabaudit.functions.columns import column


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; NULL equals NULL and NaN equals NaN."""
    return df.distinct()


def pick_per_key(df: DataFrame, key: str | Sequence[str], order_col: str, latest: bool = True) -> DataFrame:
    """For each key, the row with the largest (or smallest) ``order_col``.

    ``max_by``/``min_by`` over a struct of the row keep one row per key with
    partial aggregation.  Rows tied on key and ``order_col`` must be identical
    for the result to be unique.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[column(c) for c in others])
    pick = F.max_by if latest else F.min_by
    picked = df.groupBy(*[column(k) for k in keys]).agg(pick(row, column(order_col)).alias("_row"))
    return picked.select(*[column(k) for k in keys], "_row.*").select(*[column(c) for c in df.columns])


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_col: str) -> DataFrame:
    """The current version of each key: the row with the latest ``order_col``."""
    return pick_per_key(df, key, order_col, latest=True)


def first_per_key(df: DataFrame, key: str | Sequence[str], order_col: str) -> DataFrame:
    """The first delivery of each key: the row with the earliest ``order_col``."""
    return pick_per_key(df, key, order_col, latest=False)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "copies") -> DataFrame:
    """Keys that occur on two or more rows, with their number of rows."""
    return (
        df.groupBy(*[column(k) for k in keys])
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) >= 2)
    )


def version_report(
    df: DataFrame,
    key: str,
    time_col: str,
    compare: Sequence[str] | None = None,
    time_identifies_version: bool = False,
) -> DataFrame:
    """Keys delivered in two or more distinct versions, and what changed.

    Versions are the distinct rows of a key.  ``changed_columns`` lists, in
    schema order, the compared columns whose value is not the same in all
    versions: min and max differ, or some versions are NULL and others not
    (NaN equals NaN).  One de-duplicating aggregate and one grouped aggregate,
    both partially aggregated.

    When rows equal in ``key`` and ``time_col`` are known to be identical
    (``time_identifies_version``), a key has two versions exactly when its
    earliest and latest times differ.  Those keys are found first with a
    narrow aggregate of key and time only, and only their rows are
    de-duplicated and compared.
    """
    cols = compare if compare is not None else [c for c in df.columns if c not in (key, time_col)]
    source = df
    if time_identifies_version:
        redelivered = (
            df.groupBy(column(key))
            .agg(F.min(column(time_col)).alias("_first"), F.max(column(time_col)).alias("_last"))
            .filter(F.col("_first") != F.col("_last"))
            .select(column(key))
        )
        source = df.join(redelivered, key, "left_semi")
    versions = source.distinct()
    aggs = [
        F.count(F.lit(1)).alias("n_versions"),
        F.min(column(time_col)).alias("first_received"),
        F.max(column(time_col)).alias("last_received"),
    ]
    for i, c in enumerate(cols):
        aggs += [
            F.min(column(c)).alias(f"_mn{i}"),
            F.max(column(c)).alias(f"_mx{i}"),
            F.count(column(c)).alias(f"_nn{i}"),
        ]
    g = versions.groupBy(column(key)).agg(*aggs).filter(F.col("n_versions") >= 2)
    changed = []
    for i, c in enumerate(cols):
        differs = (F.col(f"_mn{i}") != F.col(f"_mx{i}")) | (
            (F.col(f"_nn{i}") > 0) & (F.col(f"_nn{i}") < F.col("n_versions"))
        )
        changed.append(F.when(differs, F.lit(c)))
    return g.select(
        column(key),
        "n_versions",
        "first_received",
        "last_received",
        F.filter(F.array(*changed), lambda x: x.isNotNull()).alias("changed_columns"),
    )
