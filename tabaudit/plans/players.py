"""Weekly player statistics: ingest checks, season tables and leaderboards.

``player_weeks`` has one row per player per game week (rows equal in
``player_id, season, week`` are exported copies).  The leaderboards group
regular-season rows of 2005 to 2023 by display name and season, sum and
average the weekly totals, derive ratios of sums, keep groups above a volume
threshold and take the top 40.  Each is one lazy plan with a single shuffle
(the grouping) and a top-k that never sorts the whole table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabaudit.functions.predicates import in_levels, in_range
from tabaudit.functions.ratios import ratio
from tabaudit.operators.checks import LevelsCheck, MissingCheck, RangeCheck, apply_checks
from tabaudit.operators.dedup import distinct_rows, duplicate_keys
from tabaudit.operators.ranking import Leaderboard, group_measures, top_k, top_per_group
from tabaudit.operators.summaries import extrema, frequencies
from tabaudit.plans.common import dataset_output, load
from tabaudit.sources.tables import write_table

WEEKS = "player_weeks"
PLAYERS = "players"
TEAMS = "teams"
WEEK_KEY = ("player_id", "season", "week")
FIRST_SEASON, LAST_SEASON = 2005, 2023
REGULAR = "REG"
SEASON_TYPES = ("REG", "POST")
NAME_SEASON = ("player_display_name", "season")
PASSING = ("completions", "attempts", "passing_yards", "passing_tds", "interceptions")

QB_RATIOS = {
    "completion_percentage": ("completions_sum", "attempts_sum"),
    "td_int_ratio": ("passing_tds_sum", "interceptions_sum"),
}
QB_BOARD = Leaderboard(
    keys=NAME_SEASON,
    measures=PASSING,
    ratios=QB_RATIOS,
    threshold=("attempts_sum", 50),
    order_by="completion_percentage",
    k=40,
)


def weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly player statistics as exported."""
    return load(spark, data_dir, WEEKS)


def regular_season_rows(df: DataFrame, positions: tuple[str, ...]) -> DataFrame:
    """Regular-season rows of the given positions from 2005 to 2023 (exact text match)."""
    pos = F.col("position") == positions[0] if len(positions) == 1 else F.col("position").isin(list(positions))
    return df.filter(
        pos & (F.col("season_type") == REGULAR) & F.col("season").between(FIRST_SEASON, LAST_SEASON)
    )


def qb_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season quarterback rows of 2005 to 2023, copies kept."""
    return regular_season_rows(weeks(spark, data_dir), ("QB",))


def unique_weeks(df: DataFrame) -> DataFrame:
    """Each exported player week once.

    Copies of a week are identical rows, so a distinct over the columns in
    use keeps one of each (a hash aggregate with every column as a key,
    unlike ``dropDuplicates`` on the key, a sort-based ``first`` per column).
    """
    return distinct_rows(df)


# --- quarterback leaderboards ------------------------------------------------


def qb_leaderboard_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 40 qualifying quarterback seasons by completion rate."""
    return QB_BOARD.run(qb_rows(spark, data_dir))


def qb_leaderboard_td_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 40 by touchdown-to-interception ratio; no interceptions means no ratio, ranked last."""
    board = replace(QB_BOARD, order_by="td_int_ratio")
    return board.run(qb_rows(spark, data_dir))


def qb_board_inf() -> Leaderboard:
    """The pandas-style board: NULL keys dropped, x/0 is +infinity for the TD ratio."""
    return replace(QB_BOARD, order_by="td_int_ratio", on_zero={"td_int_ratio": "inf"}, dropna_keys=True)


def qb_leaderboard_td_int_inf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 40 by touchdown-to-interception ratio with seasons without interceptions first."""
    return qb_board_inf().run(qb_rows(spark, data_dir))


def qb_season_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every qualifying quarterback season with sums, means and both ratios."""
    return QB_BOARD.table(qb_rows(spark, data_dir))


def _of_seasons(stored: DataFrame, run: DataFrame) -> DataFrame:
    """Rows of the seasons in ``run``; a stored table also keeps seasons of earlier runs."""
    seasons = run.select(F.col("season").alias("_season")).distinct()
    return stored.join(seasons, F.col("season").eqNullSafe(F.col("_season")), "left_semi")


def qb_season_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every qualifying quarterback season, partitioned by season."""
    table = qb_season_rows(spark, data_dir)
    out = dataset_output(spark, "qb_season_table", data_dir)
    write_table(table, out, partition_by=["season"])
    return _of_seasons(spark.read.schema(table.schema).parquet(out).select(*table.columns), table)


def qb_top_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best qualifying quarterback seasons by completion rate within each season."""
    table = qb_season_rows(spark, data_dir)
    ranked = top_per_group(
        table,
        ["season"],
        [F.col("completion_percentage").desc_nulls_last(), F.col("player_display_name").asc_nulls_first()],
        3,
    )
    return ranked.select("season", "rank", "player_display_name", "attempts_sum", "completion_percentage")


def _board_by_player_id() -> Leaderboard:
    return Leaderboard(
        keys=("player_id", "season"),
        measures=("completions", "attempts", "passing_tds", "interceptions"),
        stats=("sum",),
        ratios=QB_RATIOS,
        threshold=("attempts_sum", 50),
        order_by="completion_percentage",
        k=40,
    )


def _weeks_by_player_id(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = qb_rows(spark, data_dir).select(*WEEK_KEY, "completions", "attempts", "passing_tds", "interceptions")
    return unique_weeks(rows)


def qb_leaderboard_by_player_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion-rate top 40 keyed by player id, each exported week counted once."""
    return _board_by_player_id().run(_weeks_by_player_id(spark, data_dir))


def qb_season_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of both quarterback ratios from one qualifying season of a player to the next."""
    seasons = _board_by_player_id().table(_weeks_by_player_id(spark, data_dir))
    before = lambda c: F.lag(c).over(Window.partitionBy("player_id").orderBy("season"))
    return (
        seasons.select(
            "player_id",
            "season",
            before("season").alias("previous_season"),
            "completion_percentage",
            "td_int_ratio",
            (F.col("completion_percentage") - before("completion_percentage")).alias("completion_change"),
            (F.col("td_int_ratio") - before("td_int_ratio")).alias("td_int_change"),
        )
        .where("previous_season is not null")
    )


def td_int_policy_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which seasons each zero-interception policy puts in its top 40, and their ratios.

    Both lists come from the same grouped table; each is a top-k of at most
    40 rows, and only those keys are joined back (broadcast) for the ratios.
    """
    rows = qb_rows(spark, data_dir)
    table = group_measures(rows, NAME_SEASON, PASSING).filter(F.col("attempts_sum") >= 50)
    exists_inf = F.col("player_display_name").isNotNull()
    table = table.select(
        "player_display_name",
        "season",
        ratio(F.col("passing_tds_sum"), F.col("interceptions_sum"), "null").alias("td_int_ratio_null"),
        F.when(exists_inf, ratio(F.col("passing_tds_sum"), F.col("interceptions_sum"), "inf")).alias(
            "td_int_ratio_inf"
        ),
    )
    null_list = top_k(table, "td_int_ratio_null", 40, NAME_SEASON).select(
        *NAME_SEASON, F.lit(True).alias("in_null_policy"), F.lit(False).alias("in_inf_policy")
    )
    inf_list = top_k(table.filter(exists_inf), "td_int_ratio_inf", 40, NAME_SEASON).select(
        *NAME_SEASON, F.lit(False).alias("in_null_policy"), F.lit(True).alias("in_inf_policy")
    )
    # At most 80 rows (two top-40 lists), so broadcasting them is safe.  Every
    # listed key comes from ``table``, so an inner join keeps all of them.
    listed = (
        null_list.unionByName(inf_list)
        .groupBy(*NAME_SEASON)
        .agg(F.max("in_null_policy").alias("in_null_policy"), F.max("in_inf_policy").alias("in_inf_policy"))
    )
    b, t = F.broadcast(listed).alias("b"), table.alias("t")
    return t.join(b, _same_group("b", "t"), "inner").select(
        "b.player_display_name",
        "b.season",
        "b.in_null_policy",
        "b.in_inf_policy",
        "t.td_int_ratio_null",
        "t.td_int_ratio_inf",
    )


def _same_group(a: str, b: str):
    """Join condition on (display name, season) with NULL names matching each other."""
    return F.col(f"{a}.player_display_name").eqNullSafe(F.col(f"{b}.player_display_name")) & (
        F.col(f"{a}.season") == F.col(f"{b}.season")
    )


# --- other leaderboards and season tables ------------------------------------


def rb_leaderboard_yards_per_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 40 running-back seasons by yards per carry, at least 100 carries."""
    board = Leaderboard(
        keys=NAME_SEASON,
        measures=("carries", "rushing_yards", "rushing_tds"),
        stats=("sum",),
        ratios={"yards_per_carry": ("rushing_yards_sum", "carries_sum")},
        threshold=("carries_sum", 100),
        order_by="yards_per_carry",
        k=40,
    )
    return board.run(regular_season_rows(weeks(spark, data_dir), ("RB",)))


def receiver_leaderboard_catch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 40 receiver and tight-end seasons by catch rate, at least 50 targets."""
    board = Leaderboard(
        keys=NAME_SEASON,
        measures=("targets", "receptions", "receiving_yards"),
        stats=("sum",),
        ratios={"catch_rate": ("receptions_sum", "targets_sum")},
        threshold=("targets_sum", 50),
        order_by="catch_rate",
        k=40,
    )
    return board.run(regular_season_rows(weeks(spark, data_dir), ("WR", "TE")))


def team_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season totals per team and season from the weekly rows."""
    df = weeks(spark, data_dir).filter(F.col("season_type") == REGULAR)
    return (
        df.groupBy("recent_team", "season")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("passing_yards").alias("passing_yards_sum"),
            F.sum("rushing_yards").alias("rushing_yards_sum"),
            F.sum("receiving_yards").alias("receiving_yards_sum"),
            F.sum("passing_tds").alias("passing_tds_sum"),
            F.sum("completions").alias("_completions"),
            F.sum("attempts").alias("_attempts"),
        )
        .withColumn("completion_percentage", ratio(F.col("_completions"), F.col("_attempts")))
        .drop("_completions", "_attempts")
    )


def player_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career totals per player id over all seasons, each exported week counted once."""
    stats = ("passing_yards", "rushing_yards", "receiving_yards", "passing_tds", "rushing_tds", "receiving_tds")
    df = unique_weeks(weeks(spark, data_dir).select(*WEEK_KEY, *stats))
    return df.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        *[F.sum(s).alias(f"{s}_sum") for s in stats],
    )


def qb_opponent_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterback seasons by completions relative to what their opponents usually allow.

    Every week's attempts times the completion rate that the opponent allowed
    that season are the completions to expect; above 1 is better than usual.
    """
    rows = distinct_rows(qb_rows(spark, data_dir)).dropna(subset=["completions", "attempts", "opponent_team"])
    against = rows.groupBy("player_id", "season", "opponent_team").agg(F.sum("completions").alias("completions"), F.sum("attempts").alias("attempts"))
    allowed = against.groupBy("season", "opponent_team").agg(
        F.coalesce(F.try_divide(F.sum("completions"), F.sum("attempts")), F.lit(0.0)).alias("allowed_rate")
    )
    seasons = (
        against.join(allowed, ["season", "opponent_team"])
        .groupBy("player_id", "season")
        .agg(
            F.sum("completions").alias("completions_sum"),
            F.sum("attempts").alias("attempts_sum"),
            F.sum(F.col("attempts") * F.col("allowed_rate")).alias("expected_completions"),
        )
        .where("attempts_sum >= 50")
    )
    return seasons.withColumn("completion_index", F.try_divide("completions_sum", "expected_completions"))


# --- ingest and checks ---------------------------------------------------------


def player_weeks_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exported copies, flag basic validity, write partitioned by season."""
    df = unique_weeks(weeks(spark, data_dir))
    flagged = apply_checks(
        df,
        [
            LevelsCheck("season_type", SEASON_TYPES),
            RangeCheck("week", 1, 22),
            MissingCheck("player_display_name"),
        ],
        strict=True,
    )
    out = dataset_output(spark, "player_weeks_ingest", data_dir)
    write_table(flagged, out, partition_by=["season"])
    return _of_seasons(spark.read.schema(flagged.schema).parquet(out).select(*flagged.columns), weeks(spark, data_dir))


def player_weeks_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player weeks exported more than once, with their number of copies."""
    return duplicate_keys(weeks(spark, data_dir), list(WEEK_KEY))


def player_weeks_minmax_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min and max of every numeric column per season (the season included)."""
    return extrema(weeks(spark, data_dir), by="season")


def counts_two_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of (position, season type) pairs, sorted, NULL first."""
    return frequencies(weeks(spark, data_dir), "position", "season_type")


def season_type_levels_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rows with ``season_type_in_levels`` (REG or POST) and ``week_in_range`` (1 to 22)."""
    df = weeks(spark, data_dir)
    return df.withColumns(
        {
            "season_type_in_levels": in_levels(F.col("season_type"), SEASON_TYPES),
            "week_in_range": in_range(F.col("week"), 1, 22),
        }
    )


def shared_display_name_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names carried by two or more player ids, with the ids and row count.

    The id set of a name is built with partial aggregation (each task keeps
    only distinct ids), so it is bounded by the number of namesakes, not rows.
    """
    df = weeks(spark, data_dir).filter(F.col("player_display_name").isNotNull())
    return (
        df.groupBy("player_display_name")
        .agg(F.collect_set("player_id").alias("_ids"), F.count(F.lit(1)).alias("n_rows"))
        .filter(F.size("_ids") >= 2)
        .select(
            "player_display_name",
            F.size("_ids").cast("bigint").alias("n_player_ids"),
            F.array_sort("_ids").alias("player_ids"),
            "n_rows",
        )
    )


def team_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team and opponent codes of weekly rows that the teams table does not know.

    Codes are counted first (partial aggregation), then anti-joined with the
    known codes, so the join sees one row per distinct code.
    """
    df = weeks(spark, data_dir)
    pairs = df.select(
        F.explode(
            F.array(
                F.struct(F.lit("recent_team").alias("column_name"), F.col("recent_team").alias("code")),
                F.struct(F.lit("opponent_team").alias("column_name"), F.col("opponent_team").alias("code")),
            )
        ).alias("p")
    ).select("p.column_name", "p.code")
    counts = pairs.filter(F.col("code").isNotNull()).groupBy("column_name", "code").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    known = load(spark, data_dir, TEAMS).select(F.col("team_abbr").alias("code"))
    return counts.join(known, "code", "left_anti").select("column_name", "code", "n_rows")


def roster_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rows whose display name is NULL or differs from the player registry's."""
    wk = unique_weeks(weeks(spark, data_dir).select(*WEEK_KEY, F.col("player_display_name").alias("weekly_name")))
    roster = load(spark, data_dir, PLAYERS).select("player_id", F.col("display_name").alias("roster_name"))
    joined = wk.join(roster, "player_id", "inner")
    differs = F.col("weekly_name").isNull() | (F.col("weekly_name") != F.col("roster_name"))
    return joined.filter(differs).select("player_id", "season", "week", "weekly_name", "roster_name")


def qb_season_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and mean of the passing measures per (display name, season); NULL names kept."""
    return group_measures(qb_rows(spark, data_dir), NAME_SEASON, PASSING)


def qb_season_measures_dropna(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same grouped measures with rows of NULL name or season left out first."""
    return group_measures(qb_rows(spark, data_dir), NAME_SEASON, PASSING, dropna_keys=True)


def qb_season_rows_inf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying seasons under the infinity policy for the touchdown ratio."""
    return qb_board_inf().table(qb_rows(spark, data_dir))


def first_position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of the sorted (position, season type) frequency table."""
    return counts_two_columns(spark, data_dir).limit(5)
