-- Completion-rate top 40 keyed by player id, exported copies counted once.
WITH qb AS (
  SELECT DISTINCT * FROM player_weeks
  WHERE position = 'QB' AND season_type = 'REG' AND season BETWEEN 2005 AND 2023),
groups AS (
  SELECT player_id, season,
         CAST(SUM(completions) AS BIGINT) AS completions_sum, CAST(SUM(attempts) AS BIGINT) AS attempts_sum,
         CAST(SUM(passing_tds) AS BIGINT) AS passing_tds_sum, CAST(SUM(interceptions) AS BIGINT) AS interceptions_sum
  FROM qb GROUP BY player_id, season HAVING SUM(attempts) >= 50)
SELECT *, CAST(completions_sum AS DOUBLE) / NULLIF(attempts_sum, 0) AS completion_percentage,
       CAST(passing_tds_sum AS DOUBLE) / NULLIF(interceptions_sum, 0) AS td_int_ratio
FROM groups
ORDER BY completion_percentage DESC NULLS LAST, player_id, season LIMIT 40;
