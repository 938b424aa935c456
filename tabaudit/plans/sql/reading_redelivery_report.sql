-- Reading ids with two or more distinct versions, when they arrived and what changed.
WITH versions AS (SELECT DISTINCT * FROM air_readings),
g AS (SELECT reading_id, COUNT(*) AS n_versions, timezone('UTC', MIN(received_at)) AS first_received, timezone('UTC', MAX(received_at)) AS last_received,
  list_filter([CASE WHEN MIN(station_id) <> MAX(station_id) OR (COUNT(station_id) > 0 AND COUNT(station_id) < COUNT(*)) THEN 'station_id' END,
    CASE WHEN MIN(reading_date) <> MAX(reading_date) OR (COUNT(reading_date) > 0 AND COUNT(reading_date) < COUNT(*)) THEN 'reading_date' END,
    CASE WHEN MIN(reading_time) <> MAX(reading_time) OR (COUNT(reading_time) > 0 AND COUNT(reading_time) < COUNT(*)) THEN 'reading_time' END,
    CASE WHEN MIN(co_gt) <> MAX(co_gt) OR (COUNT(co_gt) > 0 AND COUNT(co_gt) < COUNT(*)) THEN 'co_gt' END,
    CASE WHEN MIN(nmhc_gt) <> MAX(nmhc_gt) OR (COUNT(nmhc_gt) > 0 AND COUNT(nmhc_gt) < COUNT(*)) THEN 'nmhc_gt' END,
    CASE WHEN MIN(c6h6_gt) <> MAX(c6h6_gt) OR (COUNT(c6h6_gt) > 0 AND COUNT(c6h6_gt) < COUNT(*)) THEN 'c6h6_gt' END,
    CASE WHEN MIN(nox_gt) <> MAX(nox_gt) OR (COUNT(nox_gt) > 0 AND COUNT(nox_gt) < COUNT(*)) THEN 'nox_gt' END,
    CASE WHEN MIN(no2_gt) <> MAX(no2_gt) OR (COUNT(no2_gt) > 0 AND COUNT(no2_gt) < COUNT(*)) THEN 'no2_gt' END,
    CASE WHEN MIN(sensor_co) <> MAX(sensor_co) OR (COUNT(sensor_co) > 0 AND COUNT(sensor_co) < COUNT(*)) THEN 'sensor_co' END,
    CASE WHEN MIN(sensor_o3) <> MAX(sensor_o3) OR (COUNT(sensor_o3) > 0 AND COUNT(sensor_o3) < COUNT(*)) THEN 'sensor_o3' END,
    CASE WHEN MIN(temperature) <> MAX(temperature) OR (COUNT(temperature) > 0 AND COUNT(temperature) < COUNT(*)) THEN 'temperature' END,
    CASE WHEN MIN(rel_humidity) <> MAX(rel_humidity) OR (COUNT(rel_humidity) > 0 AND COUNT(rel_humidity) < COUNT(*)) THEN 'rel_humidity' END,
    CASE WHEN MIN(abs_humidity) <> MAX(abs_humidity) OR (COUNT(abs_humidity) > 0 AND COUNT(abs_humidity) < COUNT(*)) THEN 'abs_humidity' END
  ], lambda x: x IS NOT NULL) AS changed_columns
  FROM versions GROUP BY reading_id HAVING COUNT(*) >= 2)
SELECT * FROM g;
