-- Per-date temperature and humidity extrema joined on the date, NULL dates matching.
WITH t AS (SELECT reading_date, MIN(temperature) AS temperature_min, MAX(temperature) AS temperature_max
           FROM air_readings GROUP BY reading_date),
     h AS (SELECT reading_date, MIN(rel_humidity) AS rel_humidity_min, MAX(rel_humidity) AS rel_humidity_max
           FROM air_readings GROUP BY reading_date)
SELECT t.reading_date, temperature_min, temperature_max, rel_humidity_min, rel_humidity_max
FROM t JOIN h ON t.reading_date IS NOT DISTINCT FROM h.reading_date;
