-- Regular-season totals per team code and season.
SELECT recent_team, season, COUNT(*) AS n_rows,
       CAST(SUM(passing_yards) AS BIGINT) AS passing_yards_sum, CAST(SUM(rushing_yards) AS BIGINT) AS rushing_yards_sum,
       CAST(SUM(receiving_yards) AS BIGINT) AS receiving_yards_sum, CAST(SUM(passing_tds) AS BIGINT) AS passing_tds_sum,
       CAST(SUM(completions) AS DOUBLE) / NULLIF(SUM(attempts), 0) AS completion_percentage
FROM player_weeks WHERE season_type = 'REG' GROUP BY recent_team, season;
