-- Agreement of the two carbon-monoxide instruments per station and month.
WITH parts AS (
  SELECT station_id, co_gt, sensor_co,
         regexp_extract(trim(reading_date), '^(\d{1,2})/(\d{1,2})/(\d{4})$', ['m', 'd', 'y']) AS d
  FROM air_readings),
days AS (
  SELECT station_id, co_gt, sensor_co,
         CASE WHEN d.m <> '' THEN try(make_date(CAST(d.y AS BIGINT), CAST(d.m AS BIGINT), CAST(d.d AS BIGINT))) END AS day
  FROM parts WHERE isfinite(co_gt) AND co_gt <> -200 AND sensor_co <> -200)
SELECT station_id, CAST(date_trunc('month', day) AS DATE) AS month, COUNT(*) AS n_pairs,
       CASE WHEN MIN(co_gt) < MAX(co_gt) AND MIN(sensor_co) < MAX(sensor_co) THEN corr(co_gt, sensor_co) END AS co_correlation,
       AVG(sensor_co - co_gt) AS mean_difference
FROM days WHERE day IS NOT NULL GROUP BY ALL;
