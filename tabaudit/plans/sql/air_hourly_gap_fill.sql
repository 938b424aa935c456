-- Every hour of a station, short gaps interpolated between the nearest finite means.
WITH curated AS (@air_curated_hourly),
means AS (UNPIVOT (SELECT station_id, hour_start, CASE WHEN isfinite(co_gt_mean) THEN co_gt_mean END AS co_gt_mean, CASE WHEN isfinite(c6h6_gt_mean) THEN c6h6_gt_mean END AS c6h6_gt_mean, CASE WHEN isfinite(nox_gt_mean) THEN nox_gt_mean END AS nox_gt_mean, CASE WHEN isfinite(no2_gt_mean) THEN no2_gt_mean END AS no2_gt_mean, CASE WHEN isfinite(temperature_mean) THEN temperature_mean END AS temperature_mean, CASE WHEN isfinite(rel_humidity_mean) THEN rel_humidity_mean END AS rel_humidity_mean FROM curated)
  ON co_gt_mean, c6h6_gt_mean, nox_gt_mean, no2_gt_mean, temperature_mean, rel_humidity_mean INTO NAME measure VALUE mean),
gaps AS (
  SELECT *, lead(hour_start) OVER w AS next_start, lead(mean) OVER w AS next_mean
  FROM means WINDOW w AS (PARTITION BY station_id, measure ORDER BY hour_start)),
filled AS (
  SELECT station_id, measure, hour_start, mean, false AS interpolated FROM gaps
  UNION ALL
  SELECT station_id, measure, hour_start + to_hours(k), mean + (next_mean - mean) * k / (epoch(next_start - hour_start) / 3600), true
  FROM gaps, range(1, 6) steps(k)
  WHERE next_start - hour_start <= INTERVAL 6 HOUR AND hour_start + to_hours(k) < next_start),
hours AS (
  SELECT station_id, unnest(generate_series(MIN(hour_start), MAX(hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM curated GROUP BY station_id)
SELECT h.station_id, h.hour_start,
       MAX(mean) FILTER (measure = 'co_gt_mean') AS co_gt_mean,
       MAX(mean) FILTER (measure = 'c6h6_gt_mean') AS c6h6_gt_mean,
       MAX(mean) FILTER (measure = 'nox_gt_mean') AS nox_gt_mean,
       MAX(mean) FILTER (measure = 'no2_gt_mean') AS no2_gt_mean,
       MAX(mean) FILTER (measure = 'temperature_mean') AS temperature_mean,
       MAX(mean) FILTER (measure = 'rel_humidity_mean') AS rel_humidity_mean,
       [c FOR c IN ['co_gt_mean', 'c6h6_gt_mean', 'nox_gt_mean', 'no2_gt_mean', 'temperature_mean', 'rel_humidity_mean'] IF list_contains(COALESCE(list(measure) FILTER (interpolated), []), c)] AS filled_columns
FROM hours h LEFT JOIN filled f ON h.station_id = f.station_id AND h.hour_start = f.hour_start
GROUP BY h.station_id, h.hour_start;
