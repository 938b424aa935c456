-- Distinct weekly rows with three validity flags.
SELECT *, season_type IN ('REG', 'POST') AS season_type_in_levels, week BETWEEN 1 AND 22 AS week_in_range,
       player_display_name IS NULL AS player_display_name_is_missing
FROM (SELECT DISTINCT * FROM player_weeks);
