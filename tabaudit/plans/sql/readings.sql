-- The readings as delivered.
SELECT * REPLACE (timezone('UTC', received_at) AS received_at) FROM air_readings;
