WITH counts AS (
  SELECT date_trunc('month', tpep_dropoff_datetime)::DATE AS dropoff_month, vendorid, count(*) AS trip_count
  FROM yellow_trips
  WHERE tpep_dropoff_datetime IS NOT NULL
  GROUP BY ALL
)
SELECT
  this.*,
  this.trip_count / sum(this.trip_count) OVER (PARTITION BY this.dropoff_month) AS trip_share,
  coalesce(previous.trip_count, 0) AS previous_count,
  (this.trip_count - previous.trip_count) / previous.trip_count AS growth
FROM counts AS this
LEFT JOIN counts AS previous
  ON this.vendorid IS NOT DISTINCT FROM previous.vendorid
  AND this.dropoff_month = previous.dropoff_month + INTERVAL 1 MONTH
