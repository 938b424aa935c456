-- Per station: readings with a known measurement time and how late they arrived.
WITH parts AS (
  SELECT station_id, received_at,
         regexp_extract(trim(reading_date), '^(\d{1,2})/(\d{1,2})/(\d{4})$', ['m', 'd', 'y']) AS d,
         regexp_extract(reading_time, '^(\d{2}):(\d{2}):(\d{2})$', ['h', 'mi', 's']) AS t
  FROM air_readings),
timed AS (
  SELECT station_id, received_at,
         CASE WHEN d.m <> '' AND t.h <> '' THEN
           try(make_timestamptz(CAST(d.y AS BIGINT), CAST(d.m AS BIGINT), CAST(d.d AS BIGINT),
                                CAST(t.h AS BIGINT), CAST(t.mi AS BIGINT), CAST(t.s AS DOUBLE), 'UTC'))
         END AS measured_at
  FROM parts),
delays AS (
  SELECT station_id, CAST(epoch_us(received_at) - epoch_us(measured_at) AS DOUBLE) / 1000000 AS delay FROM timed)
SELECT station_id, COUNT(*) AS n_rows, COUNT(delay) AS n_timed,
       COUNT(*) FILTER (WHERE delay > 3600) AS n_late_hour,
       COUNT(*) FILTER (WHERE delay > 86400) AS n_late_day,
       MAX(delay) AS max_delay_seconds
FROM delays GROUP BY station_id;
