WITH records AS (
  SELECT *, coalesce(total_amount < 0, false) AS is_refund
  FROM (SELECT true AS is_old, * FROM yellow_trips UNION ALL BY NAME SELECT false AS is_old, * FROM yellow_redelivery)
)
SELECT
  if(is_old, 'existing', 'inserted') AS origin,
  row_id,
  vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, is_refund,
  if(isnan(total_amount), NULL, total_amount) AS total_amount
FROM records
QUALIFY is_old OR row_number() OVER (
  PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, is_refund
  ORDER BY is_old DESC, row_id
) = 1
