-- Cleaned readings failing a range check, with the names of the failed checks.
WITH cleaned AS (
  SELECT NULLIF(reading_id, -200) AS reading_id, NULLIF(station_id, -200) AS station_id,
         reading_date, reading_time,
         NULLIF(co_gt, -200) AS co_gt, NULLIF(nmhc_gt, -200) AS nmhc_gt, NULLIF(c6h6_gt, -200) AS c6h6_gt,
         NULLIF(nox_gt, -200) AS nox_gt, NULLIF(no2_gt, -200) AS no2_gt,
         NULLIF(sensor_co, -200) AS sensor_co, NULLIF(sensor_o3, -200) AS sensor_o3,
         NULLIF(temperature, -200) AS temperature, NULLIF(rel_humidity, -200) AS rel_humidity,
         NULLIF(abs_humidity, -200) AS abs_humidity, timezone('UTC', received_at) AS received_at
  FROM air_readings),
flagged AS (
  SELECT *, list_filter([
           CASE WHEN NOT (temperature BETWEEN 0 AND 40) THEN 'temperature_in_range' END,
           CASE WHEN NOT (c6h6_gt >= 0) THEN 'c6h6_gt_in_range' END,
           CASE WHEN NOT (rel_humidity <= 80) THEN 'rel_humidity_in_range' END],
         lambda x: x IS NOT NULL) AS failed_checks
  FROM cleaned)
SELECT * FROM flagged WHERE len(failed_checks) > 0;
