-- Monthly means of the readings as known at the month's end, and as known now.
WITH timed AS (
  SELECT DISTINCT reading_id, station_id, received_at, temperature, co_gt, no2_gt,
         regexp_extract(trim(reading_date), '^(\d{1,2})/(\d{1,2})/(\d{4})$', ['m', 'd', 'y']) AS d,
         regexp_extract(reading_time, '^(\d{2}):(\d{2}):(\d{2})$', ['h', 'mi', 's']) AS t
  FROM air_readings),
placed AS (
  SELECT *, CASE WHEN d.m <> '' AND t.h <> '' THEN
           CAST(date_trunc('month', try(make_timestamp(CAST(d.y AS BIGINT), CAST(d.m AS BIGINT), CAST(d.d AS BIGINT),
                                                       CAST(t.h AS BIGINT), CAST(t.mi AS BIGINT), CAST(t.s AS DOUBLE)))) AS DATE) END AS month
  FROM timed),
months AS (SELECT DISTINCT month, timezone('UTC', CAST(month + INTERVAL 1 MONTH AS TIMESTAMP)) AS ended FROM placed WHERE month IS NOT NULL),
reports AS (
  SELECT p.*, 'first' AS report FROM placed p JOIN months m USING (month)
  WHERE epoch_us(p.received_at) < epoch_us(ended)
    AND NOT EXISTS (SELECT 1 FROM placed o WHERE o.reading_id = p.reading_id AND o.received_at > p.received_at AND epoch_us(o.received_at) < epoch_us(ended))
  UNION ALL
  SELECT p.*, 'current' FROM placed p
  WHERE month IS NOT NULL AND NOT EXISTS (SELECT 1 FROM placed o WHERE o.reading_id = p.reading_id AND o.received_at > p.received_at))
SELECT station_id, month, COUNT(*) FILTER (report = 'first') AS n_first, COUNT(*) FILTER (report = 'current') AS n_current,
       AVG(temperature) FILTER (report = 'first' AND temperature <> -200 AND NOT isnan(temperature)) AS temperature_mean_first,
       AVG(temperature) FILTER (report = 'current' AND temperature <> -200 AND NOT isnan(temperature)) AS temperature_mean_current,
       AVG(co_gt) FILTER (report = 'first' AND co_gt <> -200 AND NOT isnan(co_gt)) AS co_gt_mean_first,
       AVG(co_gt) FILTER (report = 'current' AND co_gt <> -200 AND NOT isnan(co_gt)) AS co_gt_mean_current,
       AVG(no2_gt) FILTER (report = 'first' AND no2_gt <> -200) AS no2_gt_mean_first,
       AVG(no2_gt) FILTER (report = 'current' AND no2_gt <> -200) AS no2_gt_mean_current
FROM reports GROUP BY station_id, month;
