-- One row per distinct reading row.
SELECT DISTINCT * REPLACE (timezone('UTC', received_at) AS received_at) FROM air_readings;
