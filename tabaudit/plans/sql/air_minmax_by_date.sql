-- Min and max of every numeric column per date text.
SELECT reading_date, MIN(reading_id) AS reading_id_min, MAX(reading_id) AS reading_id_max,
       MIN(station_id) AS station_id_min, MAX(station_id) AS station_id_max,
       MIN(co_gt) AS co_gt_min, MAX(co_gt) AS co_gt_max,
       MIN(nmhc_gt) AS nmhc_gt_min, MAX(nmhc_gt) AS nmhc_gt_max,
       MIN(c6h6_gt) AS c6h6_gt_min, MAX(c6h6_gt) AS c6h6_gt_max,
       MIN(nox_gt) AS nox_gt_min, MAX(nox_gt) AS nox_gt_max,
       MIN(no2_gt) AS no2_gt_min, MAX(no2_gt) AS no2_gt_max,
       MIN(sensor_co) AS sensor_co_min, MAX(sensor_co) AS sensor_co_max,
       MIN(sensor_o3) AS sensor_o3_min, MAX(sensor_o3) AS sensor_o3_max,
       MIN(temperature) AS temperature_min, MAX(temperature) AS temperature_max,
       MIN(rel_humidity) AS rel_humidity_min, MAX(rel_humidity) AS rel_humidity_max,
       MIN(abs_humidity) AS abs_humidity_min, MAX(abs_humidity) AS abs_humidity_max
FROM air_readings GROUP BY reading_date;
