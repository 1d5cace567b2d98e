SELECT
  pulocationid,
  window_start,
  window_start + INTERVAL 1 HOUR AS window_end,
  count(*) AS trip_count,
  sum(coalesce(passenger_count, 0))::BIGINT AS passengers
FROM (
  SELECT *, time_bucket(INTERVAL 15 MINUTE, lpep_pickup_datetime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
  FROM green_trips
  WHERE lpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
)
GROUP BY ALL
