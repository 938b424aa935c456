-- NULLs, -200 codes, NaN and missing share of each numeric column.
SELECT 'reading_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE reading_id IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE reading_id = -200) AS n_sentinel, CAST(0 AS BIGINT) AS n_nan,
       CAST(COUNT(*) FILTER (WHERE reading_id IS NULL OR reading_id = -200) AS DOUBLE) / COUNT(*) AS missing_share
FROM air_readings
UNION ALL
SELECT 'station_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE station_id IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE station_id = -200) AS n_sentinel, CAST(0 AS BIGINT) AS n_nan,
       CAST(COUNT(*) FILTER (WHERE station_id IS NULL OR station_id = -200) AS DOUBLE) / COUNT(*) AS missing_share
FROM air_readings
UNION ALL
SELECT 'co_gt' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE co_gt IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE co_gt = -200) AS n_sentinel, CAST(COUNT(*) FILTER (WHERE isnan(co_gt)) AS BIGINT) AS n_nan,
       CAST(COUNT(*) FILTER (WHERE co_gt IS NULL OR co_gt = -200) AS DOUBLE) / COUNT(*) AS missing_share
FROM air_readings
UNION ALL
SELECT 'nmhc_gt' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE nmhc_gt IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE nmhc_gt = -200) AS n_sentinel, CAST(0 AS BIGINT) AS n_nan,
       CAST(COUNT(*) FILTER (WHERE nmhc_gt IS NULL OR nmhc_gt = -200) AS DOUBLE) / COUNT(*) AS missing_share
FROM air_readings
UNION ALL
SELECT 'c6h6_gt' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE c6h6_gt IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE c6h6_gt = -200) AS n_sentinel, CAST(COUNT(*) FILTER (WHERE isnan(c6h6_gt)) AS BIGINT) AS n_nan,
       CAST(COUNT(*) FILTER (WHERE c6h6_gt IS NULL OR c6h6_gt = -200) AS DOUBLE) / COUNT(*) AS missing_share
FROM air_readings
UNION ALL
SELECT 'nox_gt' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE nox_gt IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE nox_gt = -200) AS n_sentinel, CAST(0 AS BIGINT) AS n_nan,
       CAST(COUNT(*) FILTER (WHERE nox_gt IS NULL OR nox_gt = -200) AS DOUBLE) / COUNT(*) AS missing_share
FROM air_readings
UNION ALL
SELECT 'no2_gt' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE no2_gt IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE no2_gt = -200) AS n_sentinel, CAST(0 AS BIGINT) AS n_nan,
       CAST(COUNT(*) FILTER (WHERE no2_gt IS NULL OR no2_gt = -200) AS DOUBLE) / COUNT(*) AS missing_share
FROM air_readings
UNION ALL
SELECT 'sensor_co' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE sensor_co IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE sensor_co = -200) AS n_sentinel, CAST(0 AS BIGINT) AS n_nan,
       CAST(COUNT(*) FILTER (WHERE sensor_co IS NULL OR sensor_co = -200) AS DOUBLE) / COUNT(*) AS missing_share
FROM air_readings
UNION ALL
SELECT 'sensor_o3' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE sensor_o3 IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE sensor_o3 = -200) AS n_sentinel, CAST(0 AS BIGINT) AS n_nan,
       CAST(COUNT(*) FILTER (WHERE sensor_o3 IS NULL OR sensor_o3 = -200) AS DOUBLE) / COUNT(*) AS missing_share
FROM air_readings
UNION ALL
SELECT 'temperature' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE temperature IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE temperature = -200) AS n_sentinel, CAST(COUNT(*) FILTER (WHERE isnan(temperature)) AS BIGINT) AS n_nan,
       CAST(COUNT(*) FILTER (WHERE temperature IS NULL OR temperature = -200) AS DOUBLE) / COUNT(*) AS missing_share
FROM air_readings
UNION ALL
SELECT 'rel_humidity' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE rel_humidity IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE rel_humidity = -200) AS n_sentinel, CAST(COUNT(*) FILTER (WHERE isnan(rel_humidity)) AS BIGINT) AS n_nan,
       CAST(COUNT(*) FILTER (WHERE rel_humidity IS NULL OR rel_humidity = -200) AS DOUBLE) / COUNT(*) AS missing_share
FROM air_readings
UNION ALL
SELECT 'abs_humidity' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE abs_humidity IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE abs_humidity = -200) AS n_sentinel, CAST(COUNT(*) FILTER (WHERE isnan(abs_humidity)) AS BIGINT) AS n_nan,
       CAST(COUNT(*) FILTER (WHERE abs_humidity IS NULL OR abs_humidity = -200) AS DOUBLE) / COUNT(*) AS missing_share
FROM air_readings
;
