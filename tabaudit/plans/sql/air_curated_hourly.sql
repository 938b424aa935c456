-- Hourly means of the current, cleaned readings of registered stations.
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
latest AS (
  SELECT *, CAST(time_bucket(INTERVAL 1 HOUR, measured_at) AS TIMESTAMPTZ) AS hour_start
  FROM timed QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC NULLS LAST) = 1)
SELECT station_id, hour_start, COUNT(*) AS n_readings,
       COUNT(*) FILTER (NOT COALESCE(NULLIF(temperature, -200) BETWEEN 0 AND 40, true)
                        OR NOT COALESCE(NULLIF(c6h6_gt, -200) >= 0, true)
                        OR NOT COALESCE(NULLIF(rel_humidity, -200) <= 80, true)) AS n_failing,
       AVG(co_gt) FILTER (co_gt <> -200 AND NOT isnan(co_gt)) AS co_gt_mean,
       AVG(c6h6_gt) FILTER (c6h6_gt <> -200 AND NOT isnan(c6h6_gt)) AS c6h6_gt_mean,
       AVG(nox_gt) FILTER (nox_gt <> -200) AS nox_gt_mean,
       AVG(no2_gt) FILTER (no2_gt <> -200) AS no2_gt_mean,
       AVG(temperature) FILTER (temperature <> -200 AND NOT isnan(temperature)) AS temperature_mean,
       AVG(rel_humidity) FILTER (rel_humidity <> -200 AND NOT isnan(rel_humidity)) AS rel_humidity_mean
FROM latest WHERE hour_start IS NOT NULL AND station_id IN (SELECT station_id FROM stations)
GROUP BY station_id, hour_start;
