SELECT
  pulocationid,
  dolocationid,
  count(*) AS trip_count,
  quantile_cont(duration, 0.5) AS median_seconds,
  quantile_cont(duration, 0.9) AS p90_seconds
FROM (SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS duration FROM yellow_trips)
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND duration > 0
GROUP BY ALL
