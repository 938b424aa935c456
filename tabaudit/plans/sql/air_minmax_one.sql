-- Min and max temperature over all readings as given (the expression keeps NaN in the aggregate).
SELECT MIN(temperature + 0) AS temperature_min, MAX(temperature + 0) AS temperature_max FROM air_readings;
