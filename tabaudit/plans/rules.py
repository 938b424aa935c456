"""Jobs driven by the steward's rules table (``check_rules``).

The rules cover two tables: the air readings (checked after cleaning, -200
as NULL) and the weekly player statistics (checked as given).  Active rules
that cannot be applied are reported by :func:`invalid_rule_report` and
skipped by the other jobs.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tabaudit.operators.rules import active_rules, apply_rules, invalid_rules, rule_failures, rule_outcome_counts, suggest_rules
from tabaudit.plans import air, players
from tabaudit.plans.common import dataset_output, load
from tabaudit.sources.tables import write_table

RULES = "check_rules"
READING_KEY = ["reading_id", "received_at"]

log = logging.getLogger(__name__)


def rule_targets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The tables rules may target, in the form the rules judge them."""
    return {
        air.READINGS: air.cleaned(spark, data_dir),
        players.WEEKS: players.weeks(spark, data_dir),
    }


def rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The steward's rules table."""
    return load(spark, data_dir, RULES)


def _air_rules(spark: SparkSession, data_dir: str):
    targets = rule_targets(spark, data_dir)
    valid, invalid = active_rules(rules(spark, data_dir), targets)
    for rule_id, reason in invalid.items():
        log.warning("rule %s skipped: %s", rule_id, reason)
    return targets, valid.get(air.READINGS, [])


def invalid_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active rules that cannot be applied to their table, with the reason."""
    return invalid_rules(rules(spark, data_dir), rule_targets(spark, data_dir))


def rule_driven_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``reading_id, received_at`` and one flag ``rule_<id>`` per valid air rule."""
    targets, air_rules = _air_rules(spark, data_dir)
    flags = apply_rules(targets[air.READINGS], air_rules, keep=READING_KEY)
    return write_table(flags, dataset_output(spark, "rule_driven_checks", data_dir))


def check_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True, false and NULL counts of every valid rule, one aggregate pass per table."""
    targets = rule_targets(spark, data_dir)
    valid, _ = active_rules(rules(spark, data_dir), targets)
    parts = [rule_outcome_counts(df, valid.get(name, []), name) for name, df in targets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_failures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per (reading, failed air rule) as the quarantine feed."""
    targets, air_rules = _air_rules(spark, data_dir)
    failures = rule_failures(targets[air.READINGS], air_rules, keep=READING_KEY)
    return write_table(failures, dataset_output(spark, "rule_failures_long", data_dir))


def check_rules_suggested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules that the cleaned readings and the weekly player rows keep today, for a data steward to review."""
    suggested = [suggest_rules(df, name) for name, df in rule_targets(spark, data_dir).items()]
    return reduce(DataFrame.unionByName, suggested)
