-- The integer and floating columns of the readings, in schema order.
SELECT reading_id, station_id, co_gt, nmhc_gt, c6h6_gt, nox_gt, no2_gt, sensor_co, sensor_o3,
       temperature, rel_humidity, abs_humidity
FROM air_readings;
