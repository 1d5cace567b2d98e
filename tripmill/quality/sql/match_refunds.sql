WITH numbered AS (
  SELECT
    row_id,
    total_amount,
    dense_rank() OVER (
      ORDER BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, abs(total_amount)
    ) AS ride,
    row_number() OVER (
      PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount
      ORDER BY row_id
    ) AS turn
  FROM yellow_trips
  WHERE NOT isnan(total_amount)
)
SELECT refund.row_id AS refund_row_id, charge.row_id AS charge_row_id, refund.total_amount AS refund_amount
FROM (FROM numbered WHERE total_amount < 0) AS refund
LEFT JOIN (FROM numbered WHERE total_amount > 0) AS charge USING (ride, turn)
