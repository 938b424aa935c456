-- Player weeks exported two or more times.
SELECT player_id, season, week, COUNT(*) AS copies FROM player_weeks
GROUP BY player_id, season, week HAVING COUNT(*) >= 2;
