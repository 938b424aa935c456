-- Frequency table of (position, season type), NULL first.
SELECT position, season_type, COUNT(*) AS count FROM player_weeks GROUP BY position, season_type
ORDER BY position NULLS FIRST, season_type NULLS FIRST;
