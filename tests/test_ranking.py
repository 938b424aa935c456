"""Leaderboards: filters, thresholds, ties at the cut, both zero policies."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabaudit.operators.ranking import Leaderboard, group_measures, top_k, top_per_group
from tabaudit.plans import players

WEEK_SCHEMA = (
    "player_display_name string, position string, season_type string, season int, week int, "
    "completions int, attempts int, passing_yards int, passing_tds int, interceptions int"
)


def week(name, season, comp, att, tds=1, ints=1, position="QB", season_type="REG", wk=1):
    return (name, position, season_type, season, wk, comp, att, 10 * comp, tds, ints)


@pytest.fixture()
def weeks_df(spark):
    rows = [
        # 308 of 444 over three weeks: 0.6937
        week("A.Player", 2023, 100, 150, 10, 2, wk=1),
        week("A.Player", 2023, 100, 144, 11, 3, wk=2),
        week("A.Player", 2023, 108, 150, 10, 0, wk=3),
        # 49 attempts: below the threshold; 50 attempts: qualifies
        week("B.Short", 2010, 40, 49),
        week("C.Edge", 2010, 40, 50, 3, 0),
        # outside the seasons, another position, another season type
        week("D.Old", 2004, 60, 60),
        week("D.Old", 2024, 60, 60),
        week("E.Back", 2010, 60, 60, position="RB"),
        week("F.Post", 2010, 60, 60, season_type="POST"),
        # a NULL name is a group of its own
        week(None, 2012, 55, 60, 0, 0),
        # two seasons tied on completion rate
        week("G.Tie", 2015, 30, 60, 2, 1),
        week("H.Tie", 2015, 30, 60, 2, 1),
        # trailing space makes another group
        week("G.Tie ", 2015, 30, 60, 0, 0),
    ]
    return spark.createDataFrame(rows, WEEK_SCHEMA)


def qb_board(df, **changes):
    rows = players.regular_season_rows(df, ("QB",))
    from dataclasses import replace

    return replace(players.QB_BOARD, **changes).run(rows)


def test_known_completion_rate(weeks_df):
    rows = {(r[0], r[1]): r for r in qb_board(weeks_df).collect()}
    a = rows[("A.Player", 2023)]
    assert (a["completions_sum"], a["attempts_sum"]) == (308, 444)
    assert round(a["completion_percentage"], 4) == 0.6937
    assert a["completions_mean"] == pytest.approx(308 / 3)


def test_threshold_and_filters(weeks_df):
    keys = {(r[0], r[1]) for r in qb_board(weeks_df).collect()}
    assert ("C.Edge", 2010) in keys and ("B.Short", 2010) not in keys
    assert not any(k[0] in ("D.Old", "E.Back", "F.Post") for k in keys)
    assert (None, 2012) in keys and ("G.Tie ", 2015) in keys


def test_columns_of_the_leaderboard(weeks_df):
    out = qb_board(weeks_df)
    assert out.columns == [
        "player_display_name", "season",
        "completions_sum", "completions_mean", "attempts_sum", "attempts_mean",
        "passing_yards_sum", "passing_yards_mean", "passing_tds_sum", "passing_tds_mean",
        "interceptions_sum", "interceptions_mean", "completion_percentage", "td_int_ratio",
    ]
    assert dict(out.dtypes)["completions_sum"] == "bigint"


def test_tie_at_the_cut_is_broken_by_name_then_season(weeks_df):
    # Ties on completion rate 0.5: G.Tie, G.Tie (trailing space) and H.Tie.
    top = qb_board(weeks_df, k=5).collect()
    names = [r[0] for r in top]
    assert names[-2:] == ["G.Tie", "G.Tie "]


def test_null_policy_puts_zero_interceptions_last(weeks_df):
    out = qb_board(weeks_df, order_by="td_int_ratio").collect()
    ratios = [r["td_int_ratio"] for r in out]
    assert ratios[-1] is None
    assert all(x is not None for x in ratios[: ratios.index(None)])


def test_inf_policy_puts_zero_interceptions_first(weeks_df):
    out = players.qb_board_inf().run(players.regular_season_rows(weeks_df, ("QB",))).collect()
    assert math.isinf(out[0]["td_int_ratio"]) and out[0]["player_display_name"] == "C.Edge"
    names = [r[0] for r in out]
    assert None not in names
    # 0 touchdowns and 0 interceptions: NULL, ranked last
    assert out[-1]["player_display_name"] == "G.Tie " and out[-1]["td_int_ratio"] is None


def test_policies_agree_without_zero_denominators(weeks_df):
    rows = players.regular_season_rows(weeks_df, ("QB",)).filter(
        F.col("player_display_name").isNotNull() & (F.col("interceptions") > 0)
    )
    a = players.QB_BOARD.table(rows).select("player_display_name", "season", "td_int_ratio")
    b = players.qb_board_inf().table(rows).select("player_display_name", "season", "td_int_ratio")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_top_k_plans_without_full_sort(weeks_df):
    plan = qb_board(weeks_df)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_group_measures_dropna(weeks_df):
    with_null = group_measures(weeks_df, ["player_display_name", "season"], ["attempts"])
    without = group_measures(weeks_df, ["player_display_name", "season"], ["attempts"], dropna_keys=True)
    assert with_null.count() == without.count() + 1


def test_top_per_group_gives_distinct_ranks(spark):
    df = spark.createDataFrame([(1, "a", 0.5), (1, "b", 0.5), (1, "c", 0.9), (1, "d", 0.1), (2, "e", None)], "g int, n string, v double")
    out = top_per_group(df, ["g"], [F.col("v").desc_nulls_last(), F.col("n")], 3).collect()
    got = sorted((r["g"], r["rank"], r["n"]) for r in out)
    assert got == [(1, 1, "c"), (1, 2, "a"), (1, 3, "b"), (2, 1, "e")]


def test_leaderboard_rank_of_pregrouped_totals(weeks_df):
    rows = players.regular_season_rows(weeks_df, ("QB",))
    grouped = group_measures(rows, players.NAME_SEASON, players.PASSING)
    a = players.QB_BOARD.rank(grouped)
    b = players.QB_BOARD.run(rows)
    assert a.collect() == b.collect()


def test_top_k_plain(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None), (3, float("inf")), (4, 2.0)], "id int, v double")
    assert [r["id"] for r in top_k(df, "v", 3, ["id"]).collect()] == [3, 1, 4]


def test_generic_leaderboard_other_measures(spark):
    df = spark.createDataFrame([("x", 1, 10, 0), ("x", 1, 5, 0), ("y", 1, 10, 10)], "k string, s int, a int, b int")
    board = Leaderboard(keys=("k", "s"), measures=("a", "b"), stats=("sum",), ratios={"r": ("a_sum", "b_sum")}, order_by="r", k=1)
    assert board.run(df).first()["k"] == "y"
