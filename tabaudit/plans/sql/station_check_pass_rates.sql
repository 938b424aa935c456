-- True, false and NULL counts of each suite check per station, with the pass share.
WITH cleaned AS (
  SELECT NULLIF(reading_id, -200) AS reading_id, NULLIF(station_id, -200) AS station_id,
         reading_date, reading_time,
         NULLIF(co_gt, -200) AS co_gt, NULLIF(nmhc_gt, -200) AS nmhc_gt, NULLIF(c6h6_gt, -200) AS c6h6_gt,
         NULLIF(nox_gt, -200) AS nox_gt, NULLIF(no2_gt, -200) AS no2_gt,
         NULLIF(sensor_co, -200) AS sensor_co, NULLIF(sensor_o3, -200) AS sensor_o3,
         NULLIF(temperature, -200) AS temperature, NULLIF(rel_humidity, -200) AS rel_humidity,
         NULLIF(abs_humidity, -200) AS abs_humidity, timezone('UTC', received_at) AS received_at
  FROM air_readings),
flags AS (SELECT station_id,
       temperature BETWEEN 0 AND 40 AS temperature_in_range,
       c6h6_gt >= 0 AS c6h6_gt_in_range,
       rel_humidity <= 80 AS rel_humidity_in_range,
       reading_date IN ('3/10/2021', '3/11/2021', '3/12/2021') AS reading_date_in_levels,
       nmhc_gt IS NULL AS nmhc_gt_is_missing
  FROM cleaned),
counts AS (
  SELECT station_id, 'temperature_in_range' AS check_name, COUNT(*) FILTER (WHERE temperature_in_range) AS n_true,
         COUNT(*) FILTER (WHERE NOT temperature_in_range) AS n_false, COUNT(*) FILTER (WHERE temperature_in_range IS NULL) AS n_null
  FROM flags GROUP BY station_id
  UNION ALL
  SELECT station_id, 'c6h6_gt_in_range' AS check_name, COUNT(*) FILTER (WHERE c6h6_gt_in_range) AS n_true,
         COUNT(*) FILTER (WHERE NOT c6h6_gt_in_range) AS n_false, COUNT(*) FILTER (WHERE c6h6_gt_in_range IS NULL) AS n_null
  FROM flags GROUP BY station_id
  UNION ALL
  SELECT station_id, 'rel_humidity_in_range' AS check_name, COUNT(*) FILTER (WHERE rel_humidity_in_range) AS n_true,
         COUNT(*) FILTER (WHERE NOT rel_humidity_in_range) AS n_false, COUNT(*) FILTER (WHERE rel_humidity_in_range IS NULL) AS n_null
  FROM flags GROUP BY station_id
  UNION ALL
  SELECT station_id, 'reading_date_in_levels' AS check_name, COUNT(*) FILTER (WHERE reading_date_in_levels) AS n_true,
         COUNT(*) FILTER (WHERE NOT reading_date_in_levels) AS n_false, COUNT(*) FILTER (WHERE reading_date_in_levels IS NULL) AS n_null
  FROM flags GROUP BY station_id
  UNION ALL
  SELECT station_id, 'nmhc_gt_is_missing' AS check_name, COUNT(*) FILTER (WHERE nmhc_gt_is_missing) AS n_true,
         COUNT(*) FILTER (WHERE NOT nmhc_gt_is_missing) AS n_false, COUNT(*) FILTER (WHERE nmhc_gt_is_missing IS NULL) AS n_null
  FROM flags GROUP BY station_id
)
SELECT *, CASE WHEN n_true + n_false = 0 THEN NULL ELSE CAST(n_true AS DOUBLE) / (n_true + n_false) END AS pass_share
FROM counts;
