"""Checks driven by a rules table kept by a data steward.

A rules table has one row per rule: ``rule_id, table_name, column_name,
check_kind ('range' | 'levels' | 'missing'), lower, upper, levels, active``.
Rules define the *shape* of the check job (one flag column per rule), so the
active rules of a table are read on the driver as configuration, the way a
job reads its settings; their number is the number of flag columns, not a
data size.  The data itself is only ever touched by Spark: flags are one
projection, outcome counts one aggregate per table, failures one explode.

A rule is valid when its column exists in its table (exact name) and range
rules target an integer or floating column with at least one bound, levels
rules target a string column with a non-NULL list; missing rules fit any
column.  Invalid rules are reported with a reason instead of failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabaudit.functions.columns import column, field_type, is_floating_type, is_numeric_type, string_columns
from tabaudit.operators.checks import LevelsCheck, MissingCheck, RangeCheck
from tabaudit.operators.summaries import flag_counts

RULE_KINDS = ("range", "levels", "missing")
REASONS = ("unknown_column", "not_numeric", "not_string", "no_bound", "no_levels")
NUMERIC_SQL_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


@dataclass(frozen=True)
class Rule:
    rule_id: int
    table_name: str
    column_name: str
    check_kind: str
    lower: float | None
    upper: float | None
    levels: tuple[str, ...] | None

    def check(self):
        name = f"rule_{self.rule_id}"
        if self.check_kind == "range":
            return RangeCheck(self.column_name, self.lower, self.upper, name)
        if self.check_kind == "levels":
            return LevelsCheck(self.column_name, self.levels, name)
        return MissingCheck(self.column_name, name)


def schema_table(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, data_type)`` for every top-level column of the tables."""
    rows = [
        (t, f.name, f.dataType.simpleString())
        for t, df in tables.items()
        for f in df.schema.fields
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")


def rule_status(rules: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Each active rule with ``reason``: NULL when valid, else the first problem.

    A join of the rules with the tables' schemas, computed by Spark.
    """
    spark = rules.sparkSession
    # One row per column of the target tables: a bound fixed by their schemas.
    schemas = F.broadcast(schema_table(spark, tables))
    r = rules.filter(F.col("active")).alias("r")
    s = schemas.alias("s")
    joined = r.join(
        s,
        (F.col("r.table_name") == F.col("s.table_name")) & (F.col("r.column_name") == F.col("s.column_name")),
        "left",
    )
    dt = F.col("s.data_type")
    kind = F.col("r.check_kind")
    reason = (
        F.when(dt.isNull(), F.lit("unknown_column"))
        .when((kind == "range") & ~dt.isin(*NUMERIC_SQL_TYPES), F.lit("not_numeric"))
        .when((kind == "levels") & (dt != F.lit("string")), F.lit("not_string"))
        .when((kind == "range") & F.col("r.lower").isNull() & F.col("r.upper").isNull(), F.lit("no_bound"))
        .when((kind == "levels") & F.col("r.levels").isNull(), F.lit("no_levels"))
        .when(~kind.isin(*RULE_KINDS), F.lit("unknown_kind"))
    )
    return joined.select("r.*", reason.alias("reason"))


def invalid_rules(rules: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Active rules that cannot be applied: ``(rule_id, reason)``."""
    return rule_status(rules, tables).filter(F.col("reason").isNotNull()).select("rule_id", "reason")


def active_rules(rules: DataFrame, tables: dict[str, DataFrame]) -> tuple[dict[str, list[Rule]], dict[int, str]]:
    """Active rules read once: the valid ones per table (in ``rule_id`` order) and the invalid ones' reasons."""
    rows = (
        rule_status(rules, tables)
        .select("rule_id", "table_name", "column_name", "check_kind", "lower", "upper", "levels", "reason")
        .orderBy("rule_id")
        .collect()
    )
    valid: dict[str, list[Rule]] = {name: [] for name in tables}
    invalid: dict[int, str] = {}
    for r in rows:
        if r["reason"] is not None:
            invalid[int(r["rule_id"])] = r["reason"]
        else:
            valid.setdefault(r["table_name"], []).extend(_to_rules([r]))
    return valid, invalid


def _to_rules(rows) -> list[Rule]:
    return [
        Rule(
            int(r["rule_id"]),
            r["table_name"],
            r["column_name"],
            r["check_kind"],
            r["lower"],
            r["upper"],
            None if r["levels"] is None else tuple(v for v in r["levels"] if v is not None),
        )
        for r in rows
    ]


def rule_flags(rules: list[Rule]) -> dict[str, Column]:
    """Flag expression ``rule_<id>`` of each rule, in order."""
    return {rule.check().flag_name(): rule.check().expr() for rule in rules}


def apply_rules(df: DataFrame, rules: list[Rule], keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all) followed by one flag per rule."""
    cols = df.columns if keep is None else keep
    flags = rule_flags(rules)
    return df.select(*[F.col(f"`{c}`") for c in cols], *[e.alias(n) for n, e in flags.items()])


def rule_outcome_counts(df: DataFrame, rules: list[Rule], table_name: str) -> DataFrame:
    """``(rule_id, table_name, column_name, check_kind, n_true, n_false, n_null)``.

    All rules of the table are counted in one aggregate pass.
    """
    if not rules:
        schema = (
            "rule_id bigint, table_name string, column_name string, check_kind string, "
            "n_true bigint, n_false bigint, n_null bigint"
        )
        return df.sparkSession.createDataFrame([], schema)
    counts = flag_counts(df, rule_flags(rules))
    meta = {f"rule_{r.rule_id}": r for r in rules}
    rule_id = F.regexp_extract("check_name", r"^rule_(\d+)$", 1).cast("bigint")
    info = F.create_map(
        *[
            x
            for name, r in meta.items()
            for x in (F.lit(name), F.struct(F.lit(r.column_name).alias("c"), F.lit(r.check_kind).alias("k")))
        ]
    )
    return counts.select(
        rule_id.alias("rule_id"),
        F.lit(table_name).alias("table_name"),
        info[F.col("check_name")]["c"].alias("column_name"),
        info[F.col("check_name")]["k"].alias("check_kind"),
        "n_true",
        "n_false",
        "n_null",
    )


def rule_failures(df: DataFrame, rules: list[Rule], keep: list[str]) -> DataFrame:
    """One row per (input row, failed rule): ``keep`` columns and ``rule_id``.

    A NULL flag is not a failure.  The failed rule ids of a row are gathered
    into an array and exploded, a single pass with no shuffle.
    """
    failed = F.filter(
        F.array(*[F.when(~expr, F.lit(r.rule_id).cast("bigint")) for r, expr in zip(rules, rule_flags(rules).values())]),
        lambda x: x.isNotNull(),
    )
    return df.select(*[F.col(f"`{c}`") for c in keep], F.explode(failed).alias("rule_id"))


def suggest_rules(df: DataFrame, table_name: str, most_levels: int = 50) -> DataFrame:
    """A starter set of rules that ``df`` itself keeps, one row each in the form of the rules table.

    Numeric columns get the range of their values, text columns with up to
    ``most_levels`` different values get these as levels, and columns that are
    never NULL a missing rule.  A first pass estimates how many different values
    text columns have, so that only small sets are gathered.
    """
    text = string_columns(df)
    sketches = [F.hll_sketch_estimate(F.hll_sketch_agg(column(c))).alias(f"e{i}") for i, c in enumerate(text)]
    estimates = df.agg(*sketches).first() if text else ()
    few = [c for c, n in zip(text, estimates, strict=True) if n <= 2 * most_levels]
    none = F.lit(None)
    rule = lambda name, kind, lower=none, upper=none, levels=none: F.struct(
        F.lit(name).alias("column_name"), F.lit(kind).alias("check_kind"), lower.cast("double").alias("lower"), upper.cast("double").alias("upper"), levels.cast("array<string>").alias("levels")
    )
    rules, found = [], []
    for i, name in enumerate(df.columns):
        found.append(F.count_if(column(name).isNull()).alias(f"nulls{i}"))
        rules.append(F.when(F.col(f"nulls{i}") == 0, rule(name, "missing")))
        kind = field_type(df, name)
        if is_numeric_type(kind):
            value = F.when(~F.isnan(column(name)), column(name)) if is_floating_type(kind) else column(name)
            found += [F.min(value).alias(f"min{i}"), F.max(value).alias(f"max{i}")]
            rules.append(F.when(F.col(f"min{i}").isNotNull(), rule(name, "range", F.col(f"min{i}"), F.col(f"max{i}"))))
        elif name in few:
            found.append(F.sort_array(F.collect_set(column(name))).alias(f"levels{i}"))
            rules.append(F.when(F.size(f"levels{i}").between(1, most_levels), rule(name, "levels", levels=F.col(f"levels{i}"))))
    return df.agg(*found).select(F.lit(table_name).alias("table_name"), F.inline(F.array_compact(F.array(*rules))))
