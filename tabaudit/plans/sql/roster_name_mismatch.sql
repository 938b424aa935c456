-- Weekly rows whose display name is NULL or differs from the registry's.
SELECT DISTINCT w.player_id, w.season, w.week, w.player_display_name AS weekly_name, p.display_name AS roster_name
FROM player_weeks w JOIN players p ON w.player_id = p.player_id
WHERE w.player_display_name IS NULL OR w.player_display_name <> p.display_name;
