WITH ends AS (
  SELECT unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS instant, unnest([1, -1]) AS change
  FROM yellow_trips
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime
)
SELECT instant::DATE AS pickup_date, under_way::BIGINT AS peak_trips, instant AS peak_time
FROM (SELECT *, sum(change) OVER (ORDER BY instant) AS under_way FROM ends)
WHERE change = 1
QUALIFY row_number() OVER (PARTITION BY pickup_date ORDER BY under_way DESC, instant) = 1
