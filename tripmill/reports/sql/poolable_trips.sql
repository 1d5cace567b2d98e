WITH rides AS (
  SELECT DISTINCT vendorid, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime, pulocationid, dolocationid
  FROM yellow_trips
),
partners AS (
  SELECT ride.*, count(*) - 1 AS partners
  FROM rides AS ride
  JOIN rides AS other
    ON ride.pulocationid = other.pulocationid
    AND ride.dolocationid = other.dolocationid
    AND abs(epoch_us(ride.pickup) - epoch_us(other.pickup)) <= 300000000
  GROUP BY ALL
)
SELECT
  pulocationid,
  dolocationid,
  count(*) AS trip_count,
  count(*) FILTER (partners > 0) AS poolable_count,
  (sum(partners) // 2)::BIGINT AS pair_count
FROM partners
GROUP BY ALL
