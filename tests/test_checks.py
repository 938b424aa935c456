"""Row checks: flag values, NULL and NaN handling, chaining, misfits, plans."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabaudit.operators.checks import (
    CheckError,
    LevelsCheck,
    MissingCheck,
    RangeCheck,
    apply_checks,
    flag_levels,
    flag_missing,
    flag_range,
    outcome,
    sample_outcomes,
)

# id, x, s, then the expected flags: x in 0..10, x >= 0, x <= 10, x missing, s in [a, b], s in []
FLAG_TABLE = [
    (1, 0.0, "a", True, True, True, False, True, False),
    (2, 10.0, "b", True, True, True, False, True, False),
    (3, 10.5, "A", False, True, False, False, False, False),
    (4, -200.0, "", False, False, True, False, False, False),
    (5, None, None, None, None, None, True, None, None),
    (6, float("nan"), "a ", False, True, False, False, False, False),
]


@pytest.fixture()
def flag_df(spark):
    return spark.createDataFrame([r[:3] for r in FLAG_TABLE], "id int, x double, s string")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_flag_table(spark, flag_df, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        out = apply_checks(
            flag_df,
            [
                RangeCheck("x", 0, 10, name="both"),
                RangeCheck("x", lower=0, name="lower"),
                RangeCheck("x", upper=10, name="upper"),
                MissingCheck("x", name="missing"),
                LevelsCheck("s", ("a", "b"), name="levels"),
                LevelsCheck("s", (), name="empty"),
            ],
        )
        got = {r["id"]: tuple(r[c] for c in ("both", "lower", "upper", "missing", "levels", "empty")) for r in out.collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    for row in FLAG_TABLE:
        assert got[row[0]] == row[3:], f"row {row[0]}"


def test_default_flag_names_and_order(flag_df):
    out = flag_missing(flag_levels(flag_range(flag_df, "x", 0, 10), "s", ["a"]), "x")
    assert out.columns == ["id", "x", "s", "x_in_range", "s_in_levels", "x_is_missing"]


def test_missing_flag_is_never_null(flag_df):
    assert flag_missing(flag_df, "s").filter(F.col("s_is_missing").isNull()).count() == 0


def test_range_on_text_leaves_table_unchanged(flag_df):
    assert flag_range(flag_df, "s", 0, 10).columns == flag_df.columns


def test_levels_on_number_leaves_table_unchanged(flag_df):
    assert flag_levels(flag_df, "x", ["hot", "cold"]).columns == flag_df.columns


def test_unknown_column_and_no_bound_are_skipped_or_raise(flag_df):
    assert flag_range(flag_df, "nope", 0, 1).columns == flag_df.columns
    assert flag_range(flag_df, "x").columns == flag_df.columns
    with pytest.raises(CheckError):
        flag_range(flag_df, "x", strict=True)
    with pytest.raises(CheckError):
        flag_levels(flag_df, "x", ["a"], strict=True)


def test_missing_check_on_unknown_column_raises(flag_df):
    with pytest.raises(CheckError):
        flag_missing(flag_df, "nope")


def test_repeated_check_replaces_its_flag(flag_df):
    out = flag_range(flag_range(flag_df, "x", 0, 10), "x", 0, 5)
    assert out.columns.count("x_in_range") == 1
    assert out.filter("id = 2").first()["x_in_range"] is False


def test_reversed_bounds_fail_every_value(flag_df):
    out = flag_range(flag_df, "x", 10, 0).filter(F.col("x").isNotNull())
    assert {r["x_in_range"] for r in out.collect()} == {False}


def test_none_level_is_ignored(flag_df):
    out = flag_levels(flag_df, "s", ["a", None]).filter("id = 2").first()
    assert out["s_in_levels"] is False


def test_odd_column_names(spark):
    # Column names with punctuation, a dot, a space and a backtick.
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0, "v")], "`C6H6(GT)` double, `a.b` double, `a b` double, `x``y` double, count string")
    out = apply_checks(
        df,
        [RangeCheck("C6H6(GT)", lower=0), RangeCheck("a.b", upper=1), MissingCheck("a b"), RangeCheck("x`y", 0, 9)],
    )
    row = out.first()
    assert row["C6H6(GT)_in_range"] is True and row["a.b_in_range"] is False
    assert row["a b_is_missing"] is False and row["x`y_in_range"] is True


def test_numeric_types_accepted(spark):
    df = spark.sql("SELECT CAST(1 AS TINYINT) t, CAST(1 AS SMALLINT) s, 1 i, CAST(1 AS BIGINT) b, CAST(1 AS FLOAT) f, 1D d")
    out = apply_checks(df, [RangeCheck(c, 0, 2) for c in df.columns], strict=True)
    assert all(out.first()[f"{c}_in_range"] for c in df.columns)


def test_checks_add_no_shuffle(flag_df):
    out = apply_checks(flag_df, [RangeCheck("x", 0, 10), LevelsCheck("s", ("a",)), MissingCheck("x")])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_filters_reach_the_scan(spark, sf001):
    from tabaudit.plans import air

    failing = air.rows_failing_check(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(temperature)]" in failing
    missing = air.rows_missing_value(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(IsNull(temperature),EqualTo(temperature,-200.0))]" in missing
    levels = air.rows_in_levels(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "In(reading_date" in levels


def test_sample_outcomes_keeps_first_rows_per_outcome(spark):
    rows = [(i, None if i % 5 == 0 else float(i % 50)) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, t double").repartition(7)
    flagged = apply_checks(df, [RangeCheck("t", 0, 35)])
    got = sample_outcomes(flagged, outcome(F.col("t_in_range"), F.col("t")), [F.col("id")], n=2).collect()
    by = {}
    for r in got:
        by.setdefault(r["outcome"], []).append(r["id"])
    assert sorted(by["missing"]) == [0, 5]
    assert sorted(by["pass"]) == [1, 2]
    assert sorted(by["fail"]) == [36, 37]


def test_sample_outcomes_trims_before_the_shuffle(spark):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 50).cast("double").alias("t"))
    flagged = apply_checks(df, [RangeCheck("t", 0, 35)])
    plan = sample_outcomes(flagged, outcome(F.col("t_in_range")), [F.col("id")], 2)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64)),
        min_size=0,
        max_size=40,
    )
)
def test_flag_counts_add_up(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = apply_checks(df, [RangeCheck("x", -5, 5)]).groupBy("x_in_range").count().collect()
    assert sum(r["count"] for r in out) == len(values)
    truth = {True: 0, False: 0, None: 0}
    for v in values:
        truth[None if v is None else (not math.isnan(v) and -5 <= v <= 5)] += 1
    assert {r["x_in_range"]: r["count"] for r in out} == {k: v for k, v in truth.items() if v}
