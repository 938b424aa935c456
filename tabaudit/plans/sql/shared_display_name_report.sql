-- Display names carried by two or more player ids.
SELECT player_display_name, COUNT(DISTINCT player_id) AS n_player_ids,
       list_sort(list_distinct(list(player_id))) AS player_ids, COUNT(*) AS n_rows
FROM player_weeks WHERE player_display_name IS NOT NULL
GROUP BY player_display_name HAVING COUNT(DISTINCT player_id) >= 2;
