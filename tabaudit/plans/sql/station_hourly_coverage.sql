-- Per station and UTC measurement day: hours with at least one reading, and their share of 24.
WITH parts AS (
  SELECT station_id,
         regexp_extract(trim(reading_date), '^(\d{1,2})/(\d{1,2})/(\d{4})$', ['m', 'd', 'y']) AS d,
         regexp_extract(reading_time, '^(\d{2}):(\d{2}):(\d{2})$', ['h', 'mi', 's']) AS t
  FROM air_readings),
timed AS (
  SELECT station_id,
         CASE WHEN d.m <> '' AND t.h <> '' THEN
           try(make_timestamptz(CAST(d.y AS BIGINT), CAST(d.m AS BIGINT), CAST(d.d AS BIGINT),
                                CAST(t.h AS BIGINT), CAST(t.mi AS BIGINT), CAST(t.s AS DOUBLE), 'UTC'))
         END AS measured_at
  FROM parts),
hours AS (
  SELECT DISTINCT station_id, CAST(timezone('UTC', measured_at) AS DATE) AS day,
         CAST(hour(timezone('UTC', measured_at)) AS INT) AS hour
  FROM timed WHERE measured_at IS NOT NULL)
SELECT station_id, day, COUNT(*) AS n_hours, COUNT(*) / 24.0 AS coverage
FROM hours GROUP BY station_id, day;
