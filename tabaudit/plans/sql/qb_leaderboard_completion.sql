-- Top 40 qualifying quarterback seasons by completion rate.
WITH qb AS (
  SELECT * FROM player_weeks
  WHERE position = 'QB' AND season_type = 'REG' AND season BETWEEN 2005 AND 2023),
groups AS (
  SELECT player_display_name, season,
         CAST(SUM(completions) AS BIGINT) AS completions_sum, AVG(completions) AS completions_mean,
         CAST(SUM(attempts) AS BIGINT) AS attempts_sum, AVG(attempts) AS attempts_mean,
         CAST(SUM(passing_yards) AS BIGINT) AS passing_yards_sum, AVG(passing_yards) AS passing_yards_mean,
         CAST(SUM(passing_tds) AS BIGINT) AS passing_tds_sum, AVG(passing_tds) AS passing_tds_mean,
         CAST(SUM(interceptions) AS BIGINT) AS interceptions_sum, AVG(interceptions) AS interceptions_mean
  FROM qb GROUP BY player_display_name, season HAVING SUM(attempts) >= 50),
seasons AS (
  SELECT *, CAST(completions_sum AS DOUBLE) / NULLIF(attempts_sum, 0) AS completion_percentage,
         CAST(passing_tds_sum AS DOUBLE) / NULLIF(interceptions_sum, 0) AS td_int_ratio
  FROM groups)
SELECT * FROM seasons
ORDER BY completion_percentage DESC NULLS LAST, player_display_name ASC NULLS FIRST, season LIMIT 40;
