-- The first five readings by id and arrival.
SELECT * REPLACE (timezone('UTC', received_at) AS received_at) FROM air_readings ORDER BY reading_id, received_at LIMIT 5;
