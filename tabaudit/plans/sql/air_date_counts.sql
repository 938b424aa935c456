-- Frequency table of the date text, NULL first.
SELECT reading_date, COUNT(*) AS count FROM air_readings GROUP BY reading_date ORDER BY reading_date NULLS FIRST;
