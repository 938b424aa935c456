-- Each distinct date text with its allowed-days flag.
SELECT DISTINCT reading_date, reading_date IN ('3/10/2021', '3/11/2021', '3/12/2021') AS reading_date_in_levels
FROM air_readings;
