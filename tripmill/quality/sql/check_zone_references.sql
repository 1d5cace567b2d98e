WITH trips AS (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, * FROM yellow_trips
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, * FROM green_trips
),
usage AS (
  SELECT *, count(*) AS trip_count
  FROM (
    SELECT service, unnest(['pickup', 'dropoff']) AS zone_role, unnest([pulocationid, dolocationid]) AS locationid
    FROM trips
  )
  GROUP BY ALL
)
SELECT
  service,
  zone_role,
  locationid,
  CASE WHEN locationid IS NULL THEN 'missing_id' WHEN zone_rows = 0 THEN 'unknown' ELSE 'repeated' END AS problem,
  zone_rows,
  trip_count
FROM (SELECT *, (SELECT count(*) FROM zones WHERE zones.locationid = usage.locationid) AS zone_rows FROM usage)
WHERE zone_rows <> 1
