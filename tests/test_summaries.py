"""Extrema, frequency tables, merged summaries, missing and distinct profiles."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabaudit.audit import Audit
from tabaudit.operators.summaries import (
    SummaryError,
    approx_distinct,
    approx_quantiles,
    extrema,
    frequencies,
    merge_summaries,
    missing_report,
)


@pytest.fixture()
def groups_df(spark):
    rows = [
        ("a", 1, 1.0),
        ("a", 3, None),
        ("b", None, None),
        (None, 5, 2.5),
        (None, 7, float("nan")),
        ("b", 2, -1.0),
    ]
    return spark.createDataFrame(rows, "k string, n int, x double")


def test_extrema_modes(groups_df):
    one = extrema(groups_df, "n").first()
    assert (one["n_min"], one["n_max"]) == (1, 7)
    allcols = extrema(groups_df)
    assert allcols.columns == ["n_min", "n_max", "x_min", "x_max"]
    row = allcols.first()
    assert row["x_min"] == -1.0 and math.isnan(row["x_max"])
    grouped = {r["k"]: r for r in extrema(groups_df, by="k").collect()}
    assert set(grouped) == {"a", "b", None}
    assert grouped["b"]["x_max"] == -1.0
    assert grouped["a"]["x_max"] == 1.0
    assert math.isnan(grouped[None]["x_max"]) and grouped[None]["x_min"] == 2.5


def test_extrema_types_follow_columns(groups_df):
    types = dict(extrema(groups_df).dtypes)
    assert types == {"n_min": "int", "n_max": "int", "x_min": "double", "x_max": "double"}


def test_all_null_group_gives_null(spark):
    df = spark.createDataFrame([("g", None), ("g", None)], "k string, v double")
    row = extrema(df, by="k").first()
    assert row["v_min"] is None and row["v_max"] is None


def test_numeric_key_gets_its_own_pair(spark):
    df = spark.createDataFrame([(2020, 1), (2021, 5)], "season int, v int")
    out = extrema(df, by="season")
    assert out.columns == ["season", "season_min", "season_max", "v_min", "v_max"]
    assert all(r["season"] == r["season_min"] == r["season_max"] for r in out.collect())


def test_empty_table(spark):
    df = spark.createDataFrame([], "k string, v double")
    assert extrema(df, "v").collect()[0]["v_min"] is None
    assert extrema(df, "v", by="k").count() == 0


def test_string_column_is_refused(groups_df):
    with pytest.raises(SummaryError):
        extrema(groups_df, "k")
    assert Audit(groups_df).get_min_max("k") is None
    assert Audit(groups_df).get_counts("n") is None
    assert Audit(groups_df).get_counts("k", "n") is None


def test_no_numeric_column(spark):
    with pytest.raises(SummaryError):
        extrema(spark.createDataFrame([("a",)], "s string"))


def test_grouped_extrema_is_one_aggregate(spark, sf001):
    from tabaudit.plans import air

    plan = air.air_minmax_by_date(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("FileScan parquet") == 1


def test_merge_equals_single_grouped_summary(spark, odd_dir):
    from tabaudit.plans import air

    df = air.readings(spark, odd_dir)
    parts = [extrema(df, c, by="reading_date") for c in ("temperature", "rel_humidity", "co_gt")]
    merged = merge_summaries(merge_summaries(parts[0], parts[1], "reading_date"), parts[2], "reading_date")
    whole = extrema(df, ["temperature", "rel_humidity", "co_gt"], by="reading_date")
    assert merged.columns == whole.columns
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0
    assert merged.filter(F.col("reading_date").isNull()).count() == 1


def test_frequencies_sorted_null_first(groups_df):
    rows = frequencies(groups_df, "k").collect()
    assert [r["k"] for r in rows] == [None, "a", "b"]
    assert sum(r["count"] for r in rows) == groups_df.count()
    two = frequencies(groups_df, "k", "n").collect()
    assert [(r["k"], r["n"]) for r in two][:2] == [(None, 5), (None, 7)]


def test_column_called_count(spark):
    df = spark.createDataFrame([("x",), ("x",)], "count string")
    row = frequencies(df, "count").first()
    assert row[0] == "x" and row[1] == 2


def test_missing_report_against_pandas(spark, odd_dir):
    from tabaudit.plans import air

    got = {r["column_name"]: r for r in missing_report(air.readings(spark, odd_dir)).collect()}
    pdf = pd.read_parquet(f"{odd_dir}/air_readings.parquet")
    for col in ("co_gt", "nmhc_gt", "temperature"):
        s = pdf[col]
        n_nan = int(s.apply(lambda v: isinstance(v, float) and math.isnan(v)).sum()) if s.dtype.kind == "f" else 0
        r = got[col]
        assert r["n_rows"] == len(pdf)
        assert r["n_sentinel"] == int((s == -200).sum())
        # pandas reads NULL in a float column as NaN, so NULL + NaN together.
        assert r["n_null"] + r["n_nan"] == int(s.isna().sum())
        assert r["missing_share"] == pytest.approx((r["n_null"] + r["n_sentinel"]) / len(pdf))
        if col == "nmhc_gt":
            # An integer column holds no NaN; pandas shows its NULLs as NaN.
            assert r["n_nan"] == 0 and r["n_null"] == n_nan


def test_approx_distinct_against_exact(spark, odd_dir):
    from tabaudit.plans import air

    df = air.readings(spark, odd_dir)
    got = {r["column_name"]: r["approx_distinct"] for r in approx_distinct(df).collect()}
    assert set(got) == set(df.columns)
    for c in df.columns:
        exact = df.agg(F.count_distinct(F.col(c))).first()[0]
        if exact <= 1000:
            assert got[c] == exact, c
        else:
            assert abs(got[c] - exact) <= 0.05 * exact, c


def test_approx_distinct_counts_nan_once(spark):
    df = spark.createDataFrame([(float("nan"),), (float("nan"),), (1.0,), (None,)], "x double")
    assert approx_distinct(df).first()["approx_distinct"] == 2.0


def test_approx_quantiles_rank_bound(spark, odd_dir):
    from tabaudit.plans import air

    out = {r["column_name"]: r for r in air.approx_quantiles_cleaned(spark, odd_dir).collect()}
    pdf = pd.read_parquet(f"{odd_dir}/air_readings.parquet")
    for col in ("temperature", "nmhc_gt", "co_gt"):
        vals = sorted(v for v in pdf[col].dropna().tolist() if v != -200 and not (isinstance(v, float) and math.isnan(v)))
        n = len(vals)
        assert out[col]["n_values"] == n
        for q, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            v = out[col][name]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (col, name, v)


def test_approx_quantiles_of_empty_column(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    row = approx_quantiles(df, ["x"]).first()
    assert row["n_values"] == 0 and row["p50"] is None


def test_wide_table_extrema_match_per_column(spark):
    # 60 numeric columns give 120 aggregates, past whole-stage codegen's field limit.
    cols = [f"c{i}" for i in range(60)]
    df = spark.range(400).select(
        (F.col("id") % 7).alias("g"), *[((F.col("id") * (i + 3)) % 101 - 50).cast("double").alias(c) for i, c in enumerate(cols)]
    )
    wide = extrema(df, cols, by="g")
    assert len(wide.columns) == 121
    for c in ("c0", "c31", "c59"):
        one = extrema(df, c, by="g")
        picked = wide.select("g", f"{c}_min", f"{c}_max")
        assert picked.exceptAll(one).count() == 0 and one.exceptAll(picked).count() == 0
