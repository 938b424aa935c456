-- Team and opponent codes that the teams table does not know.
WITH codes AS (
  SELECT 'recent_team' AS column_name, recent_team AS code FROM player_weeks
  UNION ALL
  SELECT 'opponent_team' AS column_name, opponent_team AS code FROM player_weeks)
SELECT column_name, code, COUNT(*) AS n_rows FROM codes
WHERE code IS NOT NULL AND code NOT IN (SELECT team_abbr FROM teams)
GROUP BY column_name, code;
