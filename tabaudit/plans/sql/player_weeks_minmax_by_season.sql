-- Min and max of every numeric column per season, the season included.
SELECT season
     , MIN(season) AS season_min, MAX(season) AS season_max
     , MIN(week) AS week_min, MAX(week) AS week_max
     , MIN(completions) AS completions_min, MAX(completions) AS completions_max
     , MIN(attempts) AS attempts_min, MAX(attempts) AS attempts_max
     , MIN(passing_yards) AS passing_yards_min, MAX(passing_yards) AS passing_yards_max
     , MIN(passing_tds) AS passing_tds_min, MAX(passing_tds) AS passing_tds_max
     , MIN(interceptions) AS interceptions_min, MAX(interceptions) AS interceptions_max
     , MIN(sacks) AS sacks_min, MAX(sacks) AS sacks_max
     , MIN(sack_yards) AS sack_yards_min, MAX(sack_yards) AS sack_yards_max
     , MIN(passing_air_yards) AS passing_air_yards_min, MAX(passing_air_yards) AS passing_air_yards_max
     , MIN(passing_epa) AS passing_epa_min, MAX(passing_epa) AS passing_epa_max
     , MIN(carries) AS carries_min, MAX(carries) AS carries_max
     , MIN(rushing_yards) AS rushing_yards_min, MAX(rushing_yards) AS rushing_yards_max
     , MIN(rushing_tds) AS rushing_tds_min, MAX(rushing_tds) AS rushing_tds_max
     , MIN(receptions) AS receptions_min, MAX(receptions) AS receptions_max
     , MIN(targets) AS targets_min, MAX(targets) AS targets_max
     , MIN(receiving_yards) AS receiving_yards_min, MAX(receiving_yards) AS receiving_yards_max
     , MIN(receiving_tds) AS receiving_tds_min, MAX(receiving_tds) AS receiving_tds_max
     , MIN(fantasy_points) AS fantasy_points_min, MAX(fantasy_points) AS fantasy_points_max
     , MIN(fantasy_points_ppr) AS fantasy_points_ppr_min, MAX(fantasy_points_ppr) AS fantasy_points_ppr_max
FROM player_weeks GROUP BY season;
