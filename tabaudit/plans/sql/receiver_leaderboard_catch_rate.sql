-- Top 40 receiver and tight-end seasons by catch rate, at least 50 targets.
WITH groups AS (
  SELECT player_display_name, season, CAST(SUM(targets) AS BIGINT) AS targets_sum,
         CAST(SUM(receptions) AS BIGINT) AS receptions_sum, CAST(SUM(receiving_yards) AS BIGINT) AS receiving_yards_sum
  FROM player_weeks
  WHERE position IN ('WR', 'TE') AND season_type = 'REG' AND season BETWEEN 2005 AND 2023
  GROUP BY player_display_name, season HAVING SUM(targets) >= 50)
SELECT *, CAST(receptions_sum AS DOUBLE) / NULLIF(targets_sum, 0) AS catch_rate
FROM groups ORDER BY catch_rate DESC NULLS LAST, player_display_name ASC NULLS FIRST, season LIMIT 40;
