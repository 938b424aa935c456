-- Hourly temperatures beside the median of the three nearest stations.
WITH places AS (SELECT DISTINCT station_id, radians(latitude) AS lat, radians(longitude) AS lon FROM stations),
near AS (
  SELECT a.station_id, b.station_id AS neighbour
  FROM places a JOIN places b ON a.station_id <> b.station_id
  QUALIFY row_number() OVER (
    PARTITION BY a.station_id
    ORDER BY round(acos(least(1, sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lon - b.lon))), 7), b.station_id) <= 3),
hourly AS (SELECT station_id, hour_start, temperature_mean FROM (@air_curated_hourly) WHERE temperature_mean IS NOT NULL)
SELECT own.station_id, own.hour_start, own.temperature_mean, COUNT(*) AS n_neighbours, median(other.temperature_mean) AS neighbour_median
FROM hourly own
JOIN near ON near.station_id = own.station_id
JOIN hourly other ON other.station_id = near.neighbour AND other.hour_start = own.hour_start
GROUP BY ALL;
