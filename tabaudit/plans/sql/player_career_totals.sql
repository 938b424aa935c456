-- Career totals per player id, exported copies counted once.
WITH w AS (SELECT DISTINCT * FROM player_weeks)
SELECT player_id, COUNT(*) AS n_weeks, MIN(season) AS first_season, MAX(season) AS last_season,
       CAST(SUM(passing_yards) AS BIGINT) AS passing_yards_sum, CAST(SUM(rushing_yards) AS BIGINT) AS rushing_yards_sum,
       CAST(SUM(receiving_yards) AS BIGINT) AS receiving_yards_sum, CAST(SUM(passing_tds) AS BIGINT) AS passing_tds_sum,
       CAST(SUM(rushing_tds) AS BIGINT) AS rushing_tds_sum, CAST(SUM(receiving_tds) AS BIGINT) AS receiving_tds_sum
FROM w GROUP BY player_id;
