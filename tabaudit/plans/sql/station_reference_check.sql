-- Station ids of readings that the registry does not know.
SELECT station_id, COUNT(*) AS n_rows, timezone('UTC', MIN(received_at)) AS first_received, timezone('UTC', MAX(received_at)) AS last_received
FROM air_readings r
WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = r.station_id)
GROUP BY station_id;
