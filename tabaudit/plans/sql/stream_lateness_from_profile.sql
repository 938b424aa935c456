-- Hourly extrema over the readings that arrived within their network's usual delay.
WITH parts AS (
  SELECT r.station_id, s.network, r.received_at, NULLIF(temperature, -200) AS temperature, NULLIF(co_gt, -200) AS co_gt,
         regexp_extract(trim(reading_date), '^(\d{1,2})/(\d{1,2})/(\d{4})$', ['m', 'd', 'y']) AS d,
         regexp_extract(reading_time, '^(\d{2}):(\d{2}):(\d{2})$', ['h', 'mi', 's']) AS t
  FROM air_readings r LEFT JOIN stations s ON r.station_id = s.station_id),
timed AS (
  SELECT *, epoch_us(received_at) AS received,
         epoch_us(CASE WHEN d.m <> '' AND t.h <> '' THEN
           try(make_timestamptz(CAST(d.y AS BIGINT), CAST(d.m AS BIGINT), CAST(d.d AS BIGINT),
                                CAST(t.h AS BIGINT), CAST(t.mi AS BIGINT), CAST(t.s AS DOUBLE), 'UTC'))
         END) AS measured
  FROM parts),
delays AS (
  SELECT *, GREATEST(0, CAST(ceil((received - measured) / 3600000000.0) AS INT)) AS hours,
         measured - measured % 3600000000 AS start
  FROM timed WHERE measured IS NOT NULL),
limits AS (
  SELECT network, MIN(hours) AS limit_hours
  FROM (SELECT network, hours, COUNT(*) OVER (PARTITION BY network ORDER BY hours) AS n, COUNT(*) OVER (PARTITION BY network) AS total FROM delays)
  WHERE n * 100 >= total * 99 GROUP BY network)
SELECT d.station_id, timezone('UTC', make_timestamp(start)) AS window_start, d.network, limit_hours, COUNT(*) AS n_rows,
       MIN(temperature) AS temperature_min, MAX(temperature) AS temperature_max, MIN(co_gt) AS co_gt_min, MAX(co_gt) AS co_gt_max
FROM delays d JOIN limits l ON d.network IS NOT DISTINCT FROM l.network
WHERE received - start <= (limit_hours + 1) * 3600000000
GROUP BY d.station_id, start, d.network, limit_hours;
