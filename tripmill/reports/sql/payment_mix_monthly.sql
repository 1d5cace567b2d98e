WITH trips AS (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, * FROM yellow_trips
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, * FROM green_trips
)
SELECT
  service,
  date_trunc('month', pickup)::DATE AS pickup_month,
  count(*) FILTER (payment_type = 1) AS card_trips,
  count(*) FILTER (payment_type = 2) AS cash_trips,
  count(*) FILTER (payment_type IS NULL OR payment_type NOT IN (1, 2)) AS other_trips,
  sum(tip_amount) FILTER (tippable) / sum(fare_amount) FILTER (tippable) AS card_tip_rate
FROM (
  SELECT *, payment_type = 1 AND fare_amount > 0 AND NOT isnan(fare_amount) AND tip_amount >= 0 AND NOT isnan(tip_amount) AS tippable
  FROM trips
)
WHERE pickup IS NOT NULL
GROUP BY ALL
