"""Weekly player jobs without expected-result SQL, checked by brute force in pandas."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from tabaudit.plans import players


def qb_groups(pdf: pd.DataFrame, dropna: bool) -> pd.DataFrame:
    q = pdf[(pdf.position == "QB") & (pdf.season_type == "REG") & pdf.season.between(2005, 2023)]
    g = q.groupby(["player_display_name", "season"], dropna=dropna)[["attempts", "passing_tds", "interceptions"]].sum(min_count=1)
    return g[g.attempts >= 50].reset_index()


def ratio(tds, ints, policy):
    if pd.isna(tds) or pd.isna(ints):
        return None
    if ints == 0:
        if policy == "null" or tds == 0:
            return None
        return math.inf if tds > 0 else -math.inf
    return tds / ints


def top40(groups: pd.DataFrame, col: str):
    g = groups.copy()
    g["_null"] = g[col].isna()
    g["_name_null"] = g.player_display_name.isna()
    g["_neg"] = -g[col].astype(float)
    g = g.sort_values(["_null", "_neg", "_name_null", "player_display_name", "season"], na_position="first")
    g = g.sort_values(["_null", "_neg"], kind="stable")
    return {(None if pd.isna(r.player_display_name) else r.player_display_name, r.season) for r in g.head(40).itertuples()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_policy_diff_against_pandas(spark, dataset, sf01, odd_dir):
    data_dir = sf01 if dataset == "sf0.01" else odd_dir
    pdf = pd.read_parquet(f"{data_dir}/player_weeks.parquet")
    groups = qb_groups(pdf, dropna=False)
    groups["r_null"] = [ratio(a, b, "null") for a, b in zip(groups.passing_tds, groups.interceptions)]
    groups["r_inf"] = [
        None if pd.isna(n) else ratio(a, b, "inf")
        for n, a, b in zip(groups.player_display_name, groups.passing_tds, groups.interceptions)
    ]
    in_null = top40(groups, "r_null")
    in_inf = top40(groups[groups.player_display_name.notna()], "r_inf")
    got = {(r[0], r[1]): r for r in players.td_int_policy_diff(spark, data_dir).collect()}
    assert set(got) == in_null | in_inf
    for key, r in got.items():
        assert r["in_null_policy"] == (key in in_null)
        assert r["in_inf_policy"] == (key in in_inf)


def test_stream_leaderboard_equals_batch(spark, sf01):
    from tabaudit.streaming.players import player_weeks_stream_leaderboard

    a = player_weeks_stream_leaderboard(spark, sf01)
    b = players.qb_leaderboard_completion(spark, sf01)
    assert a.collect() == b.collect()


def test_season_table_is_partitioned_and_rerunnable(spark, sf001):
    first = players.qb_season_table(spark, sf001)
    again = players.qb_season_table(spark, sf001)
    assert first.columns == players.qb_season_rows(spark, sf001).columns
    assert again.exceptAll(players.qb_season_rows(spark, sf001)).count() == 0
    assert again.count() == players.qb_season_rows(spark, sf001).count()
