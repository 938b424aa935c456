-- Two examples per outcome (missing, pass, fail) of the 0 to 35 temperature check.
WITH cleaned AS (
  SELECT NULLIF(reading_id, -200) AS reading_id, NULLIF(station_id, -200) AS station_id,
         reading_date, reading_time,
         NULLIF(co_gt, -200) AS co_gt, NULLIF(nmhc_gt, -200) AS nmhc_gt, NULLIF(c6h6_gt, -200) AS c6h6_gt,
         NULLIF(nox_gt, -200) AS nox_gt, NULLIF(no2_gt, -200) AS no2_gt,
         NULLIF(sensor_co, -200) AS sensor_co, NULLIF(sensor_o3, -200) AS sensor_o3,
         NULLIF(temperature, -200) AS temperature, NULLIF(rel_humidity, -200) AS rel_humidity,
         NULLIF(abs_humidity, -200) AS abs_humidity, timezone('UTC', received_at) AS received_at
  FROM air_readings),
checked AS (
  SELECT reading_id, reading_date, temperature, received_at,
         temperature IS NULL AS temperature_is_missing,
         temperature BETWEEN 0 AND 35 AS temperature_in_range
  FROM cleaned),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY CASE WHEN temperature IS NULL THEN 'missing'
                             WHEN temperature_in_range THEN 'pass' ELSE 'fail' END
           ORDER BY reading_id, received_at) AS rn
  FROM checked)
SELECT reading_id, reading_date, temperature, temperature_is_missing, temperature_in_range
FROM ranked WHERE rn <= 2;
