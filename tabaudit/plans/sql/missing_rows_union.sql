-- Readings missing carbon monoxide, then readings missing nitrogen oxides, duplicates kept.
WITH cleaned AS (
  SELECT NULLIF(reading_id, -200) AS reading_id, NULLIF(station_id, -200) AS station_id,
         reading_date, reading_time,
         NULLIF(co_gt, -200) AS co_gt, NULLIF(nmhc_gt, -200) AS nmhc_gt, NULLIF(c6h6_gt, -200) AS c6h6_gt,
         NULLIF(nox_gt, -200) AS nox_gt, NULLIF(no2_gt, -200) AS no2_gt,
         NULLIF(sensor_co, -200) AS sensor_co, NULLIF(sensor_o3, -200) AS sensor_o3,
         NULLIF(temperature, -200) AS temperature, NULLIF(rel_humidity, -200) AS rel_humidity,
         NULLIF(abs_humidity, -200) AS abs_humidity, timezone('UTC', received_at) AS received_at
  FROM air_readings)
SELECT reading_id, received_at, co_gt, nox_gt FROM cleaned WHERE co_gt IS NULL
UNION ALL
SELECT reading_id, received_at, co_gt, nox_gt FROM cleaned WHERE nox_gt IS NULL;
