-- Active rules that cannot be applied to their table, with the first reason.
WITH cols AS (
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
valid AS (SELECT * FROM status WHERE reason IS NULL)
SELECT rule_id, reason FROM status WHERE reason IS NOT NULL;
