WITH usable AS (
  SELECT * FROM yellow_trips WHERE vendorid IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime
),
pickups AS (
  SELECT vendorid, pulocationid, tpep_pickup_datetime AS pickup, min(row_id) AS next_row_id
  FROM usable
  GROUP BY ALL
)
SELECT row_id, next_row_id, (epoch_us(pickup) - epoch_us(tpep_dropoff_datetime)) / 1e6 AS wait_seconds
FROM usable
ASOF LEFT JOIN pickups
  ON usable.vendorid = pickups.vendorid AND dolocationid = pickups.pulocationid AND tpep_dropoff_datetime <= pickup
WHERE dolocationid IS NOT NULL
