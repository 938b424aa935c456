-- Id, arrival time, station and temperature of every reading.
SELECT reading_id, timezone('UTC', received_at) AS received_at, station_id, temperature FROM air_readings;
