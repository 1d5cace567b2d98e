SELECT row_id, vendorid, total_amount, charge_cents / 100 AS charges, (total_cents - charge_cents) / 100 AS difference
FROM (
  SELECT
    *,
    round(total_amount * 100) AS total_cents,
    list_sum([
      CASE WHEN isfinite(charge) THEN round(charge * 100) ELSE 0 END
      FOR charge IN [fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge]
    ]) AS charge_cents
  FROM yellow_trips
  WHERE isfinite(total_amount)
)
WHERE total_cents <> charge_cents
