-- Min and max temperature per station, as given.
SELECT station_id, MIN(temperature) AS temperature_min, MAX(temperature) AS temperature_max
FROM air_readings GROUP BY station_id;
