"""Ratios under both zero policies, and sentinel cleaning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabaudit.functions.ratios import ratio
from tabaudit.operators.cleaning import nullify_sentinels

INF = float("inf")
# num, den, expected with on_zero="null", expected with on_zero="inf"
RATIO_TABLE = [
    (4, 2, 2.0, 2.0),
    (4, 0, None, INF),
    (-4, 0, None, -INF),
    (0, 0, None, None),
    (None, 0, None, None),
    (4, None, None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("policy", ["null", "inf"])
def test_ratio_table(spark, ansi, policy):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([r[:2] for r in RATIO_TABLE], "num bigint, den bigint")
        got = [r["q"] for r in df.select(ratio(F.col("num"), F.col("den"), policy).alias("q")).collect()]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    want = [r[2] if policy == "null" else r[3] for r in RATIO_TABLE]
    assert got == want


def test_unknown_policy_rejected():
    with pytest.raises(ValueError):
        ratio(F.col("a"), F.col("b"), "zero")


def test_sentinels_become_null_in_numeric_columns_only(spark):
    df = spark.createDataFrame(
        [(-200, -200.0, "-200", float("nan")), (3, 1.5, "x", -200.0), (None, None, None, None)],
        "i int, d double, s string, n double",
    )
    out = nullify_sentinels(df)
    assert out.schema == df.schema
    rows = out.collect()
    assert rows[0]["i"] is None and rows[0]["d"] is None and rows[0]["s"] == "-200"
    assert math.isnan(rows[0]["n"])
    assert rows[1]["n"] is None and rows[1]["i"] == 3
    assert out.count() == df.count()


def test_cleaning_selected_columns_and_other_sentinel(spark):
    df = spark.createDataFrame([(-1, -1)], "a int, b int")
    row = nullify_sentinels(df, sentinel=-1, columns=["a"]).first()
    assert row["a"] is None and row["b"] == -1


def test_cleaned_air_readings_hold_no_sentinel(spark, odd_dir):
    from tabaudit.plans import air

    df = air.cleaned(spark, odd_dir)
    bad = df.filter(F.greatest(*[(F.col(c) == -200).cast("int") for c in air.MEASURES]) == 1).count()
    assert bad == 0
    assert df.count() == air.readings(spark, odd_dir).count()


def test_nan_can_be_the_sentinel(spark):
    df = spark.createDataFrame([(float("nan"), 1), (2.0, 2)], "d double, i int")
    rows = nullify_sentinels(df, sentinel=float("nan")).collect()
    assert rows[0]["d"] is None and rows[1]["d"] == 2.0 and rows[0]["i"] == 1
