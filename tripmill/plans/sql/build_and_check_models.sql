WITH trips AS (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, * FROM yellow_trips
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, * FROM green_trips
),
rides AS (
  SELECT
    vendorid,
    count(*) AS copies,
    vendorid IS NULL OR pickup IS NULL OR dropoff IS NULL OR pulocationid IS NULL OR dolocationid IS NULL AS no_id
  FROM trips
  GROUP BY service, vendorid, pickup, dropoff, pulocationid, dolocationid
),
checks (model, check_name, failures) AS (
  SELECT 'all_trips', 'unique', count(*) FROM rides WHERE copies > 1 AND NOT no_id
  UNION ALL SELECT 'all_trips', 'not_null', coalesce(sum(copies), 0) FROM rides WHERE no_id
  UNION ALL SELECT 'vendor_trips', 'unique', count(*) FROM rides WHERE copies > 1 AND NOT no_id AND vendorid = 1
  UNION ALL SELECT 'vendor_trips', 'not_null', coalesce(sum(copies), 0) FROM rides WHERE no_id AND vendorid = 1
)
SELECT model, check_name, failures::BIGINT AS failures, failures = 0 AS passed
FROM checks
