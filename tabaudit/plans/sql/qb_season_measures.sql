-- Sums and means of the passing measures per display name and season, NULL names kept.
SELECT player_display_name, season,
       CAST(SUM(completions) AS BIGINT) AS completions_sum, AVG(completions) AS completions_mean,
       CAST(SUM(attempts) AS BIGINT) AS attempts_sum, AVG(attempts) AS attempts_mean,
       CAST(SUM(passing_yards) AS BIGINT) AS passing_yards_sum, AVG(passing_yards) AS passing_yards_mean,
       CAST(SUM(passing_tds) AS BIGINT) AS passing_tds_sum, AVG(passing_tds) AS passing_tds_mean,
       CAST(SUM(interceptions) AS BIGINT) AS interceptions_sum, AVG(interceptions) AS interceptions_mean
FROM player_weeks
WHERE position = 'QB' AND season_type = 'REG' AND season BETWEEN 2005 AND 2023
GROUP BY player_display_name, season;
