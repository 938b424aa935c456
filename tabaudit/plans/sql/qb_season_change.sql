-- Change of both quarterback ratios between neighbouring qualifying seasons of a player.
WITH qb AS (
  SELECT DISTINCT * FROM player_weeks
  WHERE position = 'QB' AND season_type = 'REG' AND season BETWEEN 2005 AND 2023),
groups AS (
  SELECT player_id, season,
         CAST(SUM(completions) AS DOUBLE) / NULLIF(SUM(attempts), 0) AS completion_percentage,
         CAST(SUM(passing_tds) AS DOUBLE) / NULLIF(SUM(interceptions), 0) AS td_int_ratio
  FROM qb GROUP BY player_id, season HAVING SUM(attempts) >= 50)
SELECT b.player_id, b.season, a.season AS previous_season, b.completion_percentage, b.td_int_ratio,
       b.completion_percentage - a.completion_percentage AS completion_change,
       b.td_int_ratio - a.td_int_ratio AS td_int_change
FROM groups b JOIN groups a ON a.player_id IS NOT DISTINCT FROM b.player_id
 AND a.season = (SELECT MAX(c.season) FROM groups c WHERE c.player_id IS NOT DISTINCT FROM b.player_id AND c.season < b.season);
