WITH trips AS (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, * FROM yellow_trips
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, * FROM green_trips
)
SELECT
  year(pickup) AS pickup_year,
  pulocationid,
  count(*) FILTER (service = 'yellow') AS yellow_count,
  count(*) FILTER (service = 'green') AS green_count,
  count(*) FILTER (service = 'green') / count(*) AS green_share
FROM trips
WHERE pickup IS NOT NULL AND pulocationid IS NOT NULL
GROUP BY ALL
