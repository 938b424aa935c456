-- Longest runs of measurement times at which a sensor block delivered nothing.
WITH parts AS (
  SELECT *,
         regexp_extract(trim(reading_date), '^(\d{1,2})/(\d{1,2})/(\d{4})$', ['m', 'd', 'y']) AS d,
         regexp_extract(reading_time, '^(\d{2}):(\d{2}):(\d{2})$', ['h', 'mi', 's']) AS t
  FROM air_readings),
timed AS (
  SELECT *,
         CASE WHEN d.m <> '' AND t.h <> '' THEN
           try(make_timestamptz(CAST(d.y AS BIGINT), CAST(d.m AS BIGINT), CAST(d.d AS BIGINT),
                                CAST(t.h AS BIGINT), CAST(t.mi AS BIGINT), CAST(t.s AS DOUBLE), 'UTC'))
         END AS measured_at
  FROM parts),
times AS (
  SELECT station_id, measured_at,
         bool_and(COALESCE(sensor_co, -200) = -200 AND COALESCE(sensor_o3, -200) = -200 AND COALESCE(temperature, -200) = -200
                  AND COALESCE(rel_humidity, -200) = -200 AND COALESCE(abs_humidity, -200) = -200) AS down
  FROM timed WHERE measured_at IS NOT NULL GROUP BY ALL),
placed AS (
  SELECT *, COUNT(*) FILTER (NOT down) OVER (PARTITION BY station_id ORDER BY measured_at) AS ups_before,
         MIN(measured_at) FILTER (NOT down) OVER (PARTITION BY station_id ORDER BY measured_at
                                                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_up
  FROM times)
SELECT station_id, MIN(measured_at) AS outage_start, MAX(measured_at) AS outage_end, COUNT(*) AS n_times, MIN(next_up) AS back_at
FROM placed WHERE down GROUP BY station_id, ups_before;
