"""Leaderboards on random weekly rows agree with a plain-Python ranking, order included."""

from __future__ import annotations

import math
from dataclasses import replace

from hypothesis import given, settings
from hypothesis import strategies as st

from tabaudit.plans import players

SCHEMA = (
    "player_display_name string, position string, season_type string, season int, week int, "
    "completions int, attempts int, passing_yards int, passing_tds int, interceptions int"
)
NAMES = st.sampled_from(["A.One", "A.One ", "B.Two", "C.Three", None])
rows = st.lists(
    st.tuples(
        NAMES,
        st.sampled_from(["QB", "QB", "RB"]),
        st.sampled_from(["REG", "REG", "POST"]),
        st.sampled_from([2004, 2005, 2010, 2023, 2024]),
        st.integers(1, 18),
        st.one_of(st.none(), st.integers(0, 40)),
        st.one_of(st.none(), st.integers(0, 60)),
        st.integers(-10, 400),
        st.one_of(st.none(), st.integers(0, 4)),
        st.one_of(st.none(), st.integers(0, 3)),
    ),
    min_size=0,
    max_size=60,
)


def reference(data, order_by: str, policy: str, k: int = 40):
    """Group, sum, threshold, ratio and rank in plain Python."""
    groups: dict = {}
    for name, pos, stype, season, _wk, comp, att, _yds, tds, ints in data:
        if pos != "QB" or stype != "REG" or not 2005 <= season <= 2023:
            continue
        if policy == "inf" and name is None:
            continue
        g = groups.setdefault((name, season), {"comp": [], "att": [], "tds": [], "ints": []})
        for key, v in (("comp", comp), ("att", att), ("tds", tds), ("ints", ints)):
            if v is not None:
                g[key].append(v)

    def total(values):
        return sum(values) if values else None

    def ratio(num, den, zero_policy):
        if num is None or den is None:
            return None
        if den == 0:
            if zero_policy == "inf" and num != 0:
                return math.inf if num > 0 else -math.inf
            return None
        return num / den

    out = []
    for (name, season), g in groups.items():
        att = total(g["att"])
        if att is None or att < 50:
            continue
        cp = ratio(total(g["comp"]), att, "null")
        td = ratio(total(g["tds"]), total(g["ints"]), policy)
        out.append((name, season, cp if order_by == "completion_percentage" else td))

    def key(r):
        name, season, metric = r
        return (metric is None, -(metric or 0.0) if metric is not None else 0.0, name is not None, name or "", season)

    return [(n, s) for n, s, _ in sorted(out, key=key)[:k]]


@settings(max_examples=12, deadline=None)
@given(rows)
def test_leaderboards_match_reference(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    qb = players.regular_season_rows(df, ("QB",))
    for board, order_by, policy in (
        (players.QB_BOARD, "completion_percentage", "null"),
        (players.qb_board_inf(), "td_int_ratio", "inf"),
    ):
        got = [(r["player_display_name"], r["season"]) for r in replace(board, order_by=order_by).run(qb).collect()]
        assert got == reference(data, order_by, policy)
