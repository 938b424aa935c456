-- Seasons in either touchdown-ratio top 40 (x/0 as NULL, or as infinity with NULL names dropped).
WITH qb AS (
  SELECT * FROM player_weeks
  WHERE position = 'QB' AND season_type = 'REG' AND season BETWEEN 2005 AND 2023),
groups AS (
  SELECT player_display_name, season, SUM(passing_tds) AS tds, SUM(interceptions) AS ints
  FROM qb GROUP BY player_display_name, season HAVING SUM(attempts) >= 50),
t AS (
  SELECT player_display_name, season,
         CAST(tds AS DOUBLE) / NULLIF(ints, 0) AS r_null,
         CASE WHEN player_display_name IS NULL THEN NULL
              WHEN ints = 0 AND tds > 0 THEN CAST('inf' AS DOUBLE)
              WHEN ints = 0 AND tds < 0 THEN CAST('-inf' AS DOUBLE)
              ELSE CAST(tds AS DOUBLE) / NULLIF(ints, 0) END AS r_inf
  FROM groups),
n AS (SELECT player_display_name, season FROM t
      ORDER BY r_null DESC NULLS LAST, player_display_name ASC NULLS FIRST, season LIMIT 40),
i AS (SELECT player_display_name, season FROM t WHERE player_display_name IS NOT NULL
      ORDER BY r_inf DESC NULLS LAST, player_display_name ASC NULLS FIRST, season LIMIT 40),
k AS (SELECT * FROM n UNION SELECT * FROM i)
SELECT k.player_display_name, k.season,
       EXISTS (SELECT 1 FROM n WHERE n.player_display_name IS NOT DISTINCT FROM k.player_display_name
                                 AND n.season = k.season) AS in_null_policy,
       EXISTS (SELECT 1 FROM i WHERE i.player_display_name IS NOT DISTINCT FROM k.player_display_name
                                 AND i.season = k.season) AS in_inf_policy,
       t.r_null AS td_int_ratio_null, t.r_inf AS td_int_ratio_inf
FROM k JOIN t ON t.player_display_name IS NOT DISTINCT FROM k.player_display_name AND t.season = k.season;
