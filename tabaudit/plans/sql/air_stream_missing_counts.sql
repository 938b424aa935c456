-- Per-station counts of rows and of missing (NULL or -200) values.
SELECT station_id, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE temperature IS NULL OR temperature = -200) AS n_temperature_missing,
       COUNT(*) FILTER (WHERE co_gt IS NULL OR co_gt = -200) AS n_co_gt_missing,
       COUNT(*) FILTER (WHERE nmhc_gt IS NULL OR nmhc_gt = -200) AS n_nmhc_gt_missing
FROM air_readings GROUP BY station_id;
