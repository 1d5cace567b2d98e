WITH records AS (
  SELECT *, coalesce(total_amount < 0, false) AS is_refund
  FROM (SELECT true AS is_old, * FROM yellow_trips UNION ALL BY NAME SELECT false AS is_old, * FROM yellow_redelivery)
),
versions AS (
  SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, is_refund,
    arg_max(amounts, row_id) FILTER (is_old) AS old_amounts,
    arg_max(amounts, row_id) FILTER (NOT is_old) AS new_amounts
  FROM (SELECT *, [if(isnan(amount), NULL, amount) FOR amount IN [fare_amount, tip_amount, total_amount]] AS amounts FROM records)
  GROUP BY ALL
)
SELECT
  * EXCLUDE (old_amounts, new_amounts),
  coalesce(new_amounts, old_amounts)[1] AS fare_amount,
  coalesce(new_amounts, old_amounts)[2] AS tip_amount,
  coalesce(new_amounts, old_amounts)[3] AS total_amount,
  CASE
    WHEN old_amounts IS NULL THEN 'inserted'
    WHEN new_amounts IS NOT NULL AND new_amounts IS DISTINCT FROM old_amounts THEN 'updated'
    ELSE 'unchanged'
  END AS outcome
FROM versions
