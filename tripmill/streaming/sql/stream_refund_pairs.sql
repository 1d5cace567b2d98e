SELECT
  charge.row_id AS charge_row_id,
  refund.row_id AS refund_row_id,
  round(charge.total_amount + refund.total_amount, 2) AS net_amount
FROM green_trips AS charge
JOIN green_trips AS refund USING (vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid)
WHERE charge.total_amount > 0 AND NOT isnan(charge.total_amount) AND refund.total_amount < 0
