-- One row per reading id: its latest delivery.
SELECT * REPLACE (timezone('UTC', received_at) AS received_at) FROM air_readings
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) = 1;
