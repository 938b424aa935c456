"""Grouped measures and leaderboards.

A leaderboard is one lazy plan: filter (pushed to the scan), group with sum
and mean per measure (partial aggregation before the one shuffle), ratios of
sums, a threshold on an aggregate, then ``orderBy(...).limit(k)``, which Spark
runs as a per-task top-k merged at the end without sorting the whole input.
Ties are always broken by explicit columns so the cut at rank ``k`` is
deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabaudit.functions.columns import column
from tabaudit.functions.ratios import ratio

STATS = ("sum", "mean")


def group_measures(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    stats: Sequence[str] = STATS,
    dropna_keys: bool = False,
) -> DataFrame:
    """``{m}_sum`` and/or ``{m}_mean`` of each measure per group, measure by measure.

    Sums of integer columns are bigint, means are double; both skip NULLs and
    are NULL when every value is NULL.  NULL keys form a group unless
    ``dropna_keys`` removes those rows first (the pandas-style grouping).
    """
    for s in stats:
        if s not in STATS:
            raise ValueError(f"unknown statistic {s!r}; use {STATS}")
    src = df.dropna(subset=list(keys)) if dropna_keys else df
    aggs = []
    for m in measures:
        for s in stats:
            fn = F.sum if s == "sum" else F.avg
            aggs.append(fn(column(m)).alias(f"{m}_{s}"))
    return src.groupBy(*[column(k) for k in keys]).agg(*aggs)


def top_k(df: DataFrame, metric: str | Column, k: int, ties: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest metric, NULL last, ties by ``ties`` ascending.

    +infinity ranks above every finite value.  NULL tie keys sort first.
    """
    m = column(metric) if isinstance(metric, str) else metric
    order = [m.desc_nulls_last(), *[column(t).asc_nulls_first() for t in ties]]
    return df.orderBy(*order).limit(k)


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group in the given order, numbered from 1.

    ``row_number`` gives distinct ranks even to ties.  Spark trims each task
    to ``n`` rows per group before the shuffle (window group limit).
    """
    w = Window.partitionBy(*[column(g) for g in group]).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= n)


@dataclass(frozen=True)
class Leaderboard:
    """A parameterized ranking job: which rows, groups, measures, ratios and cut.

    ``ratios`` maps an output name to ``(numerator, denominator)`` aggregate
    column names; ``on_zero`` picks the zero-denominator policy per ratio.
    """

    keys: tuple[str, ...]
    measures: tuple[str, ...]
    ratios: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    threshold: tuple[str, float] | None = None
    order_by: str | None = None
    k: int | None = 40
    stats: tuple[str, ...] = STATS
    on_zero: Mapping[str, str] = field(default_factory=dict)
    dropna_keys: bool = False

    def table(self, rows: DataFrame) -> DataFrame:
        """Every qualifying group with its aggregates and ratios, not cut to ``k``."""
        return self.qualify(group_measures(rows, self.keys, self.measures, self.stats, self.dropna_keys))

    def qualify(self, grouped: DataFrame) -> DataFrame:
        """Ratios and threshold on already grouped measures (``{m}_sum``...)."""
        g = grouped.withColumns(
            {
                name: ratio(F.col(num), F.col(den), self.on_zero.get(name, "null"))
                for name, (num, den) in self.ratios.items()
            }
        )
        if self.threshold is not None:
            agg_name, minimum = self.threshold
            g = g.filter(F.col(agg_name) >= F.lit(minimum))
        return g

    def run(self, rows: DataFrame) -> DataFrame:
        """The top ``k`` qualifying groups by ``order_by``."""
        return self.cut(self.table(rows))

    def rank(self, grouped: DataFrame) -> DataFrame:
        """The top ``k`` from already grouped measures (as a stream's running totals)."""
        return self.cut(self.qualify(grouped))

    def cut(self, table: DataFrame) -> DataFrame:
        if self.order_by is None or self.k is None:
            return table
        return top_k(table, self.order_by, self.k, ties=self.keys)
