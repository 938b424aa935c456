-- Readings measured on one of the allowed days, exact text match.
SELECT * REPLACE (timezone('UTC', received_at) AS received_at) FROM air_readings WHERE reading_date IN ('3/10/2021', '3/11/2021', '3/12/2021');
