-- Completions of a season relative to what the opponents allowed.
WITH weeks AS (
  SELECT DISTINCT * FROM player_weeks
  WHERE position = 'QB' AND season_type = 'REG' AND season BETWEEN 2005 AND 2023
    AND completions IS NOT NULL AND attempts IS NOT NULL AND opponent_team IS NOT NULL),
allowed AS (
  SELECT season, opponent_team, COALESCE(SUM(completions) / NULLIF(CAST(SUM(attempts) AS DOUBLE), 0), 0) AS rate
  FROM weeks GROUP BY season, opponent_team)
SELECT player_id, season, CAST(SUM(completions) AS BIGINT) AS completions_sum, CAST(SUM(attempts) AS BIGINT) AS attempts_sum,
       SUM(attempts * rate) AS expected_completions, SUM(completions) / NULLIF(SUM(attempts * rate), 0) AS completion_index
FROM weeks JOIN allowed USING (season, opponent_team)
GROUP BY player_id, season HAVING SUM(attempts) >= 50;
