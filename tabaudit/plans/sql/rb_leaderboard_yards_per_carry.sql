-- Top 40 running-back seasons by yards per carry, at least 100 carries.
WITH groups AS (
  SELECT player_display_name, season, CAST(SUM(carries) AS BIGINT) AS carries_sum,
         CAST(SUM(rushing_yards) AS BIGINT) AS rushing_yards_sum, CAST(SUM(rushing_tds) AS BIGINT) AS rushing_tds_sum
  FROM player_weeks
  WHERE position = 'RB' AND season_type = 'REG' AND season BETWEEN 2005 AND 2023
  GROUP BY player_display_name, season HAVING SUM(carries) >= 100)
SELECT *, CAST(rushing_yards_sum AS DOUBLE) / NULLIF(carries_sum, 0) AS yards_per_carry
FROM groups ORDER BY yards_per_carry DESC NULLS LAST, player_display_name ASC NULLS FIRST, season LIMIT 40;
