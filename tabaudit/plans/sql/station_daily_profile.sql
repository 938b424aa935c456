-- Per station and date text: rows, then min, max and mean of four cleaned quantities.
WITH cleaned AS (
  SELECT NULLIF(reading_id, -200) AS reading_id, NULLIF(station_id, -200) AS station_id,
         reading_date, reading_time,
         NULLIF(co_gt, -200) AS co_gt, NULLIF(nmhc_gt, -200) AS nmhc_gt, NULLIF(c6h6_gt, -200) AS c6h6_gt,
         NULLIF(nox_gt, -200) AS nox_gt, NULLIF(no2_gt, -200) AS no2_gt,
         NULLIF(sensor_co, -200) AS sensor_co, NULLIF(sensor_o3, -200) AS sensor_o3,
         NULLIF(temperature, -200) AS temperature, NULLIF(rel_humidity, -200) AS rel_humidity,
         NULLIF(abs_humidity, -200) AS abs_humidity, timezone('UTC', received_at) AS received_at
  FROM air_readings)
SELECT station_id, reading_date, COUNT(*) AS n_rows,
       MIN(temperature) AS temperature_min, MAX(temperature) AS temperature_max, AVG(temperature) AS temperature_mean,
       MIN(rel_humidity) AS rel_humidity_min, MAX(rel_humidity) AS rel_humidity_max, AVG(rel_humidity) AS rel_humidity_mean,
       MIN(co_gt) AS co_gt_min, MAX(co_gt) AS co_gt_max, AVG(co_gt) AS co_gt_mean,
       MIN(no2_gt) AS no2_gt_min, MAX(no2_gt) AS no2_gt_max, AVG(no2_gt) AS no2_gt_mean
FROM cleaned GROUP BY station_id, reading_date;
