-- Readings as given with the allowed-days flag.
SELECT * REPLACE (timezone('UTC', received_at) AS received_at),
       reading_date IN ('3/10/2021', '3/11/2021', '3/12/2021') AS reading_date_in_levels
FROM air_readings;
