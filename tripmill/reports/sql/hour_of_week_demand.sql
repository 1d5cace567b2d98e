SELECT
  pulocationid,
  isodow(tpep_pickup_datetime) AS pickup_weekday,
  hour(tpep_pickup_datetime) AS pickup_hour,
  count(*) AS trip_count,
  sum(trip_distance) FILTER (timed) / sum(duration) FILTER (timed) AS speed_mph
FROM (
  SELECT
    *,
    (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 3.6e9 AS duration,
    duration > 0 AND trip_distance > 0 AND trip_distance < 100 AS timed
  FROM yellow_trips
)
WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
GROUP BY ALL
