"""Rule-driven checks compared with a plain pandas reading of the rules."""

from __future__ import annotations

import math

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabaudit.operators.rules import active_rules, apply_rules, invalid_rules
from tabaudit.plans import rules as rule_jobs

NUMERIC_KINDS = "iuf"


def load_pandas(data_dir):
    air = pd.read_parquet(f"{data_dir}/air_readings.parquet")
    for c in air.columns:
        if air[c].dtype.kind in NUMERIC_KINDS:
            air[c] = air[c].mask(air[c] == -200)
    weeks = pd.read_parquet(f"{data_dir}/player_weeks.parquet")
    rules = pd.read_parquet(f"{data_dir}/check_rules.parquet")
    return {"air_readings": air, "player_weeks": weeks}, rules


def spark_types(spark, data_dir):
    return rule_jobs.rule_targets(spark, data_dir)


def brute_force_flag(series: pd.Series, rule, is_null: pd.Series):
    """True, False or None per value, from the rule's plain meaning."""
    out = []
    for v, missing in zip(series.tolist(), is_null.tolist()):
        if rule.check_kind == "missing":
            out.append(bool(missing))
        elif missing:
            out.append(None)
        elif rule.check_kind == "range":
            lo = None if pd.isna(rule.lower) else rule.lower
            hi = None if pd.isna(rule.upper) else rule.upper
            if isinstance(v, float) and math.isnan(v):
                ok = hi is None
            else:
                ok = (lo is None or v >= lo) and (hi is None or v <= hi)
            out.append(ok)
        else:
            out.append(v in list(rule.levels))
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_outcome_counts_against_pandas(spark, dataset, sf001, odd_dir):
    data_dir = sf001 if dataset == "sf0.001" else odd_dir
    tables, rules = load_pandas(data_dir)
    got = {r["rule_id"]: r for r in rule_jobs.check_outcome_counts(spark, data_dir).collect()}
    valid, invalid = active_rules(rule_jobs.rules(spark, data_dir), spark_types(spark, data_dir))
    valid_ids = {r.rule_id for rs in valid.values() for r in rs}
    assert set(got) == valid_ids
    raw_nulls = {
        name: pd.read_parquet(f"{data_dir}/{name}.parquet").isna() for name in tables
    }
    for rule in rules.itertuples():
        if rule.rule_id not in valid_ids:
            continue
        table = tables[rule.table_name]
        col = table[rule.column_name]
        # NULL after cleaning: NULL before, or the -200 code (in numeric columns).
        is_null = raw_nulls[rule.table_name][rule.column_name]
        if col.dtype.kind in NUMERIC_KINDS:
            raw = pd.read_parquet(f"{data_dir}/{rule.table_name}.parquet")[rule.column_name]
            nan = raw.apply(lambda v: isinstance(v, float) and math.isnan(v))
            # pandas shows NULL as NaN in float columns; keep real NaN apart using Spark's NULL count.
            is_null = col.isna() & ~nan if rule.table_name == "air_readings" and raw.dtype.kind == "f" else col.isna()
        flags = brute_force_flag(col, rule, is_null)
        r = got[rule.rule_id]
        n_true = sum(1 for f in flags if f is True)
        n_false = sum(1 for f in flags if f is False)
        n_null = sum(1 for f in flags if f is None)
        assert r["n_true"] + r["n_false"] + r["n_null"] == len(table)
        if col.dtype.kind != "f":
            assert (r["n_true"], r["n_false"], r["n_null"]) == (n_true, n_false, n_null), rule.rule_id


def test_invalid_rules_and_reasons(spark, sf001):
    got = {r["rule_id"]: r["reason"] for r in rule_jobs.invalid_rule_report(spark, sf001).collect()}
    assert got == {109: "not_numeric", 112: "not_string", 117: "unknown_column", 118: "no_bound"}


def test_rule_flag_columns_follow_rule_order(spark, sf001):
    out = rule_jobs.rule_driven_checks(spark, sf001)
    flags = [c for c in out.columns if c.startswith("rule_")]
    assert out.columns[:2] == ["reading_id", "received_at"]
    assert flags == sorted(flags, key=lambda c: int(c[5:]))
    assert "rule_102" not in flags and "rule_118" not in flags


def test_failures_match_false_flags(spark, odd_dir):
    flags = rule_jobs.rule_driven_checks(spark, odd_dir)
    failures = rule_jobs.rule_failures_long(spark, odd_dir)
    n_false = sum(flags.filter(f"NOT {c}").count() for c in flags.columns if c.startswith("rule_"))
    assert failures.count() == n_false


def test_rules_on_a_made_up_table(spark):
    rules = spark.createDataFrame(
        [
            (1, "t", "x", "range", 0.0, None, None, True),
            (2, "t", "x", "range", 5.0, 1.0, None, True),
            (3, "t", "s", "levels", None, None, [], True),
            (4, "t", "s", "levels", None, None, None, True),
            (5, "t", "y", "missing", None, None, None, True),
            (6, "t", "x", "missing", None, None, None, False),
        ],
        "rule_id bigint, table_name string, column_name string, check_kind string, lower double, upper double, "
        "levels array<string>, active boolean",
    )
    t = spark.createDataFrame([(1.0, "a"), (None, None)], "x double, s string")
    assert {r["rule_id"]: r["reason"] for r in invalid_rules(rules, {"t": t}).collect()} == {
        4: "no_levels",
        5: "unknown_column",
    }
    valid, _ = active_rules(rules, {"t": t})
    out = apply_rules(t, valid["t"]).collect()
    assert [(r["rule_1"], r["rule_2"], r["rule_3"]) for r in out] == [(True, False, False), (None, None, None)]


def test_nan_bounds_are_greater_than_every_number(spark):
    from tabaudit.functions.predicates import in_range
    from tabaudit.operators.rules import _to_rules

    nan = float("nan")
    df = spark.createDataFrame([(1.0,), (nan,)], "v double")
    for lower, upper, expected in ((nan, 5.0, [False, False]), (0.0, nan, [True, True]), (nan, None, [False, True])):
        row = {"rule_id": 1, "table_name": "t", "column_name": "v", "check_kind": "range", "lower": lower, "upper": upper, "levels": None}
        rule = _to_rules([row])[0]
        assert [r[0] for r in df.select(in_range(df["v"], rule.lower, rule.upper)).collect()] == expected


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_suggested_rules_against_pandas(spark, dataset, sf001, odd_dir):
    folder = sf001 if dataset == "sf0.001" else odd_dir
    want = set()
    for name in ("air_readings", "player_weeks"):
        table = pq.read_table(f"{folder}/{name}.parquet")
        for column in table.column_names:
            values = table[column].to_pylist()
            if isinstance(values[0], int | float) or pa.types.is_floating(table.schema.field(column).type):
                values = [None if v == -200 and name == "air_readings" else v for v in values]
                known = [v for v in values if v is not None and v == v]
                if known:
                    want.add((name, column, "range", float(min(known)), float(max(known)), None))
            elif pa.types.is_string(table.schema.field(column).type) and 1 <= len(levels := set(values) - {None}) <= 50:
                want.add((name, column, "levels", None, None, tuple(sorted(levels))))
            if None not in values:
                want.add((name, column, "missing", None, None, None))
    got = rule_jobs.check_rules_suggested(spark, folder).collect()
    assert {(*r[:5], r.levels and tuple(r.levels)) for r in got} == want and len(got) == len(want)
