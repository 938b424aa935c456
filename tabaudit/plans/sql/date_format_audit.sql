-- Readings whose date is NULL or not a real strict M/D/YYYY day.
WITH parsed AS (
  SELECT reading_id, station_id, reading_date, received_at,
         regexp_extract(reading_date, '^([1-9]|1[0-2])/([1-9]|[12][0-9]|3[01])/([0-9]{4})$', ['m', 'd', 'y']) AS p
  FROM air_readings)
SELECT reading_id, station_id, reading_date, timezone('UTC', received_at) AS received_at,
       CASE WHEN reading_date IS NULL THEN 'null' ELSE 'format' END AS problem
FROM parsed
WHERE reading_date IS NULL
   OR p.m = ''
   OR try(make_date(CAST(p.y AS INT), CAST(p.m AS INT), CAST(p.d AS INT))) IS NULL;
