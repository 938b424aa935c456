-- True, false and NULL counts of every active valid rule over its table.
WITH cleaned AS (
  SELECT NULLIF(reading_id, -200) AS reading_id, NULLIF(station_id, -200) AS station_id,
         reading_date, reading_time,
         NULLIF(co_gt, -200) AS co_gt, NULLIF(nmhc_gt, -200) AS nmhc_gt, NULLIF(c6h6_gt, -200) AS c6h6_gt,
         NULLIF(nox_gt, -200) AS nox_gt, NULLIF(no2_gt, -200) AS no2_gt,
         NULLIF(sensor_co, -200) AS sensor_co, NULLIF(sensor_o3, -200) AS sensor_o3,
         NULLIF(temperature, -200) AS temperature, NULLIF(rel_humidity, -200) AS rel_humidity,
         NULLIF(abs_humidity, -200) AS abs_humidity, received_at
  FROM air_readings),
cols AS (
  SELECT table_name, column_name, data_type FROM information_schema.columns
  WHERE table_name IN ('air_readings', 'player_weeks')),
status AS (
  SELECT r.*,
         CASE WHEN c.column_name IS NULL THEN 'unknown_column'
              WHEN r.check_kind = 'range'
                   AND c.data_type NOT IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE') THEN 'not_numeric'
              WHEN r.check_kind = 'levels' AND c.data_type <> 'VARCHAR' THEN 'not_string'
              WHEN r.check_kind = 'range' AND r.lower IS NULL AND r.upper IS NULL THEN 'no_bound'
              WHEN r.check_kind = 'levels' AND r.levels IS NULL THEN 'no_levels'
         END AS reason
  FROM check_rules r LEFT JOIN cols c ON c.table_name = r.table_name AND c.column_name = r.column_name
  WHERE r.active),
valid AS (SELECT * FROM status WHERE reason IS NULL),
vals AS (
  SELECT reading_id, received_at, 'air_readings' AS table_name, 'reading_id' AS column_name, CAST(reading_id AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM cleaned
UNION ALL
  SELECT reading_id, received_at, 'air_readings' AS table_name, 'station_id' AS column_name, CAST(station_id AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM cleaned
UNION ALL
  SELECT reading_id, received_at, 'air_readings' AS table_name, 'reading_date' AS column_name, NULL AS num, CAST(reading_date AS VARCHAR) AS txt, FALSE AS other_present FROM cleaned
UNION ALL
  SELECT reading_id, received_at, 'air_readings' AS table_name, 'reading_time' AS column_name, NULL AS num, CAST(reading_time AS VARCHAR) AS txt, FALSE AS other_present FROM cleaned
UNION ALL
  SELECT reading_id, received_at, 'air_readings' AS table_name, 'co_gt' AS column_name, CAST(co_gt AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM cleaned
UNION ALL
  SELECT reading_id, received_at, 'air_readings' AS table_name, 'nmhc_gt' AS column_name, CAST(nmhc_gt AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM cleaned
UNION ALL
  SELECT reading_id, received_at, 'air_readings' AS table_name, 'c6h6_gt' AS column_name, CAST(c6h6_gt AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM cleaned
UNION ALL
  SELECT reading_id, received_at, 'air_readings' AS table_name, 'nox_gt' AS column_name, CAST(nox_gt AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM cleaned
UNION ALL
  SELECT reading_id, received_at, 'air_readings' AS table_name, 'no2_gt' AS column_name, CAST(no2_gt AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM cleaned
UNION ALL
  SELECT reading_id, received_at, 'air_readings' AS table_name, 'sensor_co' AS column_name, CAST(sensor_co AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM cleaned
UNION ALL
  SELECT reading_id, received_at, 'air_readings' AS table_name, 'sensor_o3' AS column_name, CAST(sensor_o3 AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM cleaned
UNION ALL
  SELECT reading_id, received_at, 'air_readings' AS table_name, 'temperature' AS column_name, CAST(temperature AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM cleaned
UNION ALL
  SELECT reading_id, received_at, 'air_readings' AS table_name, 'rel_humidity' AS column_name, CAST(rel_humidity AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM cleaned
UNION ALL
  SELECT reading_id, received_at, 'air_readings' AS table_name, 'abs_humidity' AS column_name, CAST(abs_humidity AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM cleaned
UNION ALL
  SELECT reading_id, received_at, 'air_readings' AS table_name, 'received_at' AS column_name, NULL AS num, CAST(NULL AS VARCHAR) AS txt, received_at IS NOT NULL AS other_present FROM cleaned
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'player_id' AS column_name, NULL AS num, CAST(player_id AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'player_name' AS column_name, NULL AS num, CAST(player_name AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'player_display_name' AS column_name, NULL AS num, CAST(player_display_name AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'position' AS column_name, NULL AS num, CAST(position AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'position_group' AS column_name, NULL AS num, CAST(position_group AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'recent_team' AS column_name, NULL AS num, CAST(recent_team AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'season' AS column_name, CAST(season AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'week' AS column_name, CAST(week AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'season_type' AS column_name, NULL AS num, CAST(season_type AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'opponent_team' AS column_name, NULL AS num, CAST(opponent_team AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'completions' AS column_name, CAST(completions AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'attempts' AS column_name, CAST(attempts AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'passing_yards' AS column_name, CAST(passing_yards AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'passing_tds' AS column_name, CAST(passing_tds AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'interceptions' AS column_name, CAST(interceptions AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'sacks' AS column_name, CAST(sacks AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'sack_yards' AS column_name, CAST(sack_yards AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'passing_air_yards' AS column_name, CAST(passing_air_yards AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'passing_epa' AS column_name, CAST(passing_epa AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'carries' AS column_name, CAST(carries AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'rushing_yards' AS column_name, CAST(rushing_yards AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'rushing_tds' AS column_name, CAST(rushing_tds AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'receptions' AS column_name, CAST(receptions AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'targets' AS column_name, CAST(targets AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'receiving_yards' AS column_name, CAST(receiving_yards AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'receiving_tds' AS column_name, CAST(receiving_tds AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'fantasy_points' AS column_name, CAST(fantasy_points AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks
UNION ALL
  SELECT CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 'player_weeks' AS table_name, 'fantasy_points_ppr' AS column_name, CAST(fantasy_points_ppr AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM player_weeks),
flags AS (
  SELECT r.rule_id, r.table_name, r.column_name, r.check_kind, r.lower, r.upper, r.levels,
         v.num, v.txt, v.other_present
  FROM vals v JOIN valid r ON r.table_name = v.table_name AND r.column_name = v.column_name),
judged AS (SELECT rule_id, table_name, column_name, check_kind, CASE WHEN check_kind = 'missing' THEN num IS NULL AND txt IS NULL AND NOT other_present
              WHEN check_kind = 'range' THEN CASE WHEN num IS NULL THEN NULL
                   ELSE (lower IS NULL OR num >= lower) AND (upper IS NULL OR num <= upper) END
              ELSE CASE WHEN txt IS NULL THEN NULL ELSE COALESCE(list_contains(levels, txt), FALSE) END END AS flag FROM flags)
SELECT rule_id, table_name, column_name, check_kind,
       COUNT(*) FILTER (WHERE flag) AS n_true,
       COUNT(*) FILTER (WHERE NOT flag) AS n_false,
       COUNT(*) FILTER (WHERE flag IS NULL) AS n_null
FROM judged GROUP BY rule_id, table_name, column_name, check_kind;
