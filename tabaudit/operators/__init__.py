"""DataFrame-to-DataFrame operators; each works with ``df.transform``."""

from tabaudit.operators.checks import (
    LevelsCheck,
    MissingCheck,
    RangeCheck,
    apply_checks,
    flag_levels,
    flag_missing,
    flag_range,
    outcome,
    sample_outcomes,
    union_all,
)
from tabaudit.operators.cleaning import nullify_sentinels
from tabaudit.operators.dedup import distinct_rows, duplicate_keys, first_per_key, latest_per_key, version_report
from tabaudit.operators.nearest import nearest_places
from tabaudit.operators.ranking import Leaderboard, group_measures, top_k, top_per_group
from tabaudit.operators.rules import active_rules, apply_rules, invalid_rules, rule_failures, rule_outcome_counts
from tabaudit.operators.summaries import (
    approx_distinct,
    approx_quantiles,
    extrema,
    flag_counts,
    frequencies,
    merge_summaries,
    missing_report,
)

__all__ = [
    "Leaderboard",
    "active_rules",
    "apply_rules",
    "invalid_rules",
    "rule_failures",
    "rule_outcome_counts",
    "LevelsCheck",
    "MissingCheck",
    "RangeCheck",
    "apply_checks",
    "approx_distinct",
    "approx_quantiles",
    "distinct_rows",
    "duplicate_keys",
    "extrema",
    "first_per_key",
    "flag_counts",
    "flag_levels",
    "flag_missing",
    "flag_range",
    "frequencies",
    "group_measures",
    "latest_per_key",
    "merge_summaries",
    "missing_report",
    "nearest_places",
    "nullify_sentinels",
    "outcome",
    "sample_outcomes",
    "top_k",
    "top_per_group",
    "union_all",
    "version_report",
]
