-- Position, name and SQL type of each column of the readings.
SELECT CAST(ordinal_position AS INT) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                      ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name = 'air_readings';
