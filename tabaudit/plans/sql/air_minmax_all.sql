-- Min and max of every numeric column, sentinel values included.
-- Each column is wrapped in an expression so that the aggregate reads the
-- values themselves rather than file statistics, which leave NaN out.
SELECT MIN(reading_id + 0) AS reading_id_min, MAX(reading_id + 0) AS reading_id_max,
       MIN(station_id + 0) AS station_id_min, MAX(station_id + 0) AS station_id_max,
       MIN(co_gt + 0) AS co_gt_min, MAX(co_gt + 0) AS co_gt_max,
       MIN(nmhc_gt + 0) AS nmhc_gt_min, MAX(nmhc_gt + 0) AS nmhc_gt_max,
       MIN(c6h6_gt + 0) AS c6h6_gt_min, MAX(c6h6_gt + 0) AS c6h6_gt_max,
       MIN(nox_gt + 0) AS nox_gt_min, MAX(nox_gt + 0) AS nox_gt_max,
       MIN(no2_gt + 0) AS no2_gt_min, MAX(no2_gt + 0) AS no2_gt_max,
       MIN(sensor_co + 0) AS sensor_co_min, MAX(sensor_co + 0) AS sensor_co_max,
       MIN(sensor_o3 + 0) AS sensor_o3_min, MAX(sensor_o3 + 0) AS sensor_o3_max,
       MIN(temperature + 0) AS temperature_min, MAX(temperature + 0) AS temperature_max,
       MIN(rel_humidity + 0) AS rel_humidity_min, MAX(rel_humidity + 0) AS rel_humidity_max,
       MIN(abs_humidity + 0) AS abs_humidity_min, MAX(abs_humidity + 0) AS abs_humidity_max
FROM air_readings;
