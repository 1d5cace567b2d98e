WITH trips AS (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, * FROM yellow_trips
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, * FROM green_trips
)
SELECT
  service,
  row_id,
  pickup AS pickup_datetime,
  dropoff AS dropoff_datetime,
  pulocationid,
  origin.borough AS pickup_borough,
  origin.zone_name AS pickup_zone,
  dolocationid,
  destination.borough AS dropoff_borough,
  destination.zone_name AS dropoff_zone,
  if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
  if(isnan(total_amount), NULL, total_amount) AS total_amount
FROM trips
JOIN zones AS origin ON origin.locationid = pulocationid
JOIN zones AS destination ON destination.locationid = dolocationid
