-- Every cleaned reading with one flag column rule_<id> per active valid rule of the readings.
-- PIVOT orders the flag columns by name, which is rule_id order while the ids have equal width.
WITH cleaned AS (
  SELECT NULLIF(reading_id, -200) AS reading_id, NULLIF(station_id, -200) AS station_id,
         reading_date, reading_time,
         NULLIF(co_gt, -200) AS co_gt, NULLIF(nmhc_gt, -200) AS nmhc_gt, NULLIF(c6h6_gt, -200) AS c6h6_gt,
         NULLIF(nox_gt, -200) AS nox_gt, NULLIF(no2_gt, -200) AS no2_gt,
         NULLIF(sensor_co, -200) AS sensor_co, NULLIF(sensor_o3, -200) AS sensor_o3,
         NULLIF(temperature, -200) AS temperature, NULLIF(rel_humidity, -200) AS rel_humidity,
         NULLIF(abs_humidity, -200) AS abs_humidity, received_at
  FROM air_readings),
numbered AS (SELECT row_number() OVER () AS row_no, * FROM cleaned),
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
  SELECT row_no, reading_id, received_at, 'air_readings' AS table_name, 'reading_id' AS column_name, CAST(reading_id AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM numbered
UNION ALL
  SELECT row_no, reading_id, received_at, 'air_readings' AS table_name, 'station_id' AS column_name, CAST(station_id AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM numbered
UNION ALL
  SELECT row_no, reading_id, received_at, 'air_readings' AS table_name, 'reading_date' AS column_name, NULL AS num, CAST(reading_date AS VARCHAR) AS txt, FALSE AS other_present FROM numbered
UNION ALL
  SELECT row_no, reading_id, received_at, 'air_readings' AS table_name, 'reading_time' AS column_name, NULL AS num, CAST(reading_time AS VARCHAR) AS txt, FALSE AS other_present FROM numbered
UNION ALL
  SELECT row_no, reading_id, received_at, 'air_readings' AS table_name, 'co_gt' AS column_name, CAST(co_gt AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM numbered
UNION ALL
  SELECT row_no, reading_id, received_at, 'air_readings' AS table_name, 'nmhc_gt' AS column_name, CAST(nmhc_gt AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM numbered
UNION ALL
  SELECT row_no, reading_id, received_at, 'air_readings' AS table_name, 'c6h6_gt' AS column_name, CAST(c6h6_gt AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM numbered
UNION ALL
  SELECT row_no, reading_id, received_at, 'air_readings' AS table_name, 'nox_gt' AS column_name, CAST(nox_gt AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM numbered
UNION ALL
  SELECT row_no, reading_id, received_at, 'air_readings' AS table_name, 'no2_gt' AS column_name, CAST(no2_gt AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM numbered
UNION ALL
  SELECT row_no, reading_id, received_at, 'air_readings' AS table_name, 'sensor_co' AS column_name, CAST(sensor_co AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM numbered
UNION ALL
  SELECT row_no, reading_id, received_at, 'air_readings' AS table_name, 'sensor_o3' AS column_name, CAST(sensor_o3 AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM numbered
UNION ALL
  SELECT row_no, reading_id, received_at, 'air_readings' AS table_name, 'temperature' AS column_name, CAST(temperature AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM numbered
UNION ALL
  SELECT row_no, reading_id, received_at, 'air_readings' AS table_name, 'rel_humidity' AS column_name, CAST(rel_humidity AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM numbered
UNION ALL
  SELECT row_no, reading_id, received_at, 'air_readings' AS table_name, 'abs_humidity' AS column_name, CAST(abs_humidity AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS txt, FALSE AS other_present FROM numbered
UNION ALL
  SELECT row_no, reading_id, received_at, 'air_readings' AS table_name, 'received_at' AS column_name, NULL AS num, CAST(NULL AS VARCHAR) AS txt, received_at IS NOT NULL AS other_present FROM numbered),
flags AS (
  SELECT v.row_no, v.reading_id, v.received_at, r.rule_id, r.check_kind, r.lower, r.upper, r.levels,
         v.num, v.txt, v.other_present
  FROM vals v JOIN valid r ON r.table_name = v.table_name AND r.column_name = v.column_name),
judged AS (SELECT row_no, reading_id, timezone('UTC', received_at) AS received_at, 'rule_' || rule_id AS rule, CASE WHEN check_kind = 'missing' THEN num IS NULL AND txt IS NULL AND NOT other_present
              WHEN check_kind = 'range' THEN CASE WHEN num IS NULL THEN NULL
                   ELSE (lower IS NULL OR num >= lower) AND (upper IS NULL OR num <= upper) END
              ELSE CASE WHEN txt IS NULL THEN NULL ELSE COALESCE(list_contains(levels, txt), FALSE) END END AS flag FROM flags)
SELECT * EXCLUDE (row_no) FROM (PIVOT judged ON rule USING first(flag) GROUP BY row_no, reading_id, received_at);
