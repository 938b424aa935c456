-- Per station and measurement hour: rows and cleaned temperature / CO extrema.
WITH cleaned AS (
  SELECT NULLIF(reading_id, -200) AS reading_id, NULLIF(station_id, -200) AS station_id,
         reading_date, reading_time,
         NULLIF(co_gt, -200) AS co_gt, NULLIF(nmhc_gt, -200) AS nmhc_gt, NULLIF(c6h6_gt, -200) AS c6h6_gt,
         NULLIF(nox_gt, -200) AS nox_gt, NULLIF(no2_gt, -200) AS no2_gt,
         NULLIF(sensor_co, -200) AS sensor_co, NULLIF(sensor_o3, -200) AS sensor_o3,
         NULLIF(temperature, -200) AS temperature, NULLIF(rel_humidity, -200) AS rel_humidity,
         NULLIF(abs_humidity, -200) AS abs_humidity, timezone('UTC', received_at) AS received_at
  FROM air_readings),
parts AS (
  SELECT station_id, temperature, co_gt,
         regexp_extract(trim(reading_date), '^(\d{1,2})/(\d{1,2})/(\d{4})$', ['m', 'd', 'y']) AS d,
         regexp_extract(reading_time, '^(\d{2}):(\d{2}):(\d{2})$', ['h', 'mi', 's']) AS t
  FROM cleaned),
timed AS (
  SELECT station_id, temperature, co_gt,
         CASE WHEN d.m <> '' AND t.h <> '' THEN
           try(make_timestamptz(CAST(d.y AS BIGINT), CAST(d.m AS BIGINT), CAST(d.d AS BIGINT),
                                CAST(t.h AS BIGINT), CAST(t.mi AS BIGINT), CAST(t.s AS DOUBLE), 'UTC'))
         END AS measured_at
  FROM parts)
SELECT station_id, date_trunc('hour', timezone('UTC', measured_at)) AS window_start, COUNT(*) AS n_rows,
       MIN(temperature) AS temperature_min, MAX(temperature) AS temperature_max,
       MIN(co_gt) AS co_gt_min, MAX(co_gt) AS co_gt_max
FROM timed WHERE measured_at IS NOT NULL
GROUP BY station_id, date_trunc('hour', timezone('UTC', measured_at));
