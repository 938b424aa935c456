"""Plan shapes and scale properties of the jobs.

* no job evaluates Python code per row (no Python UDF or pandas operator);
* summaries scan their table once;
* results do not change when the input is repartitioned or when one key
  holds a third of all rows.
"""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from tabaudit.operators.dedup import latest_per_key, version_report
from tabaudit.operators.ranking import group_measures
from tabaudit.operators.summaries import extrema, frequencies
from tabaudit.plans import air, exports, orders, players, rules

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
WRITING = {
    "air_sentinel_clean",
    "air_check_suite",
    "rule_driven_checks",
    "rule_failures_long",
    "qb_season_table",
    "player_weeks_ingest",
    "air_readings_upsert",
}


def jobs():
    for module in (air, players, rules, exports, orders):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            is_job = params[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", "'DataFrame'")
            if fn.__module__ == module.__name__ and is_job and not name.startswith("_") and name not in WRITING:
                yield name, fn


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", sorted(jobs()))
def test_no_python_in_plans(spark, sf001, name, fn):
    plan = plan_of(fn(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize(
    "name",
    ["air_minmax_all", "air_minmax_by_date", "column_missing_report", "station_check_pass_rates", "air_outcome_sample"],
)
def test_summaries_scan_once(spark, sf001, name):
    assert plan_of(getattr(air, name)(spark, sf001)).count("FileScan parquet") == 1


def hot_key_table(spark):
    """A third of the rows share one key; the rest spread over many keys."""
    hot = spark.range(30_000).select(F.lit(0).alias("k"), (F.col("id") % 97).cast("double").alias("v"), F.col("id").alias("t"))
    cold = spark.range(60_000).select((F.col("id") % 5000 + 1).alias("k"), (F.col("id") % 89).cast("double").alias("v"), F.col("id").alias("t"))
    return hot.unionByName(cold)


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize(
    "build",
    [
        lambda df: extrema(df, "v", by="k"),
        lambda df: frequencies(df, "k"),
        lambda df: group_measures(df, ["k"], ["v"]),
        lambda df: latest_per_key(df, "k", "t"),
        lambda df: version_report(df, "k", "t"),
        lambda df: version_report(df.withColumn("t", F.col("t") % 3), "k", "t", time_identifies_version=True),
    ],
)
def test_results_survive_repartitioning_and_a_hot_key(spark, build):
    df = hot_key_table(spark)
    base = build(df)
    same(build(df.repartition(13)), base)
    same(build(df.repartition(3, "k")), base)


def test_hot_key_is_combined_before_the_shuffle(spark):
    plan = plan_of(extrema(hot_key_table(spark), "v", by="k"))
    assert "partial_min" in plan and "partial_max" in plan


def test_leaderboard_plans_one_shuffle(spark, sf001):
    plan = plan_of(players.qb_leaderboard_completion(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(position), IsNotNull(season_type), IsNotNull(season), EqualTo(position,QB)" in plan


def test_dedup_reads_the_table_once(spark, sf001):
    from tabaudit.plans.air import air_readings_dedup

    assert plan_of(air_readings_dedup(spark, sf001)).count("FileScan") == 1
