WITH trips AS (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, * FROM yellow_trips
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, * FROM green_trips
),
marked AS (
  SELECT service, pickup, if(isnan(total_amount), 0, total_amount) AS amount, row_number() OVER (
    PARTITION BY
      service, vendorid, pickup, dropoff, passenger_count, ratecodeid, store_and_fwd_flag,
      pulocationid, dolocationid, payment_type,
      [if(isnan(measure), NULL, measure) FOR measure IN [
        trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, congestion_surcharge
      ]]
  ) > 1 AS is_repeat
  FROM trips
)
SELECT
  service,
  date_trunc('month', pickup)::DATE AS pickup_month,
  count(*) AS delivered_records,
  count(*) FILTER (is_repeat) AS repeated_records,
  round(coalesce(sum(amount), 0), 2) AS delivered_revenue,
  round(coalesce(sum(amount) FILTER (is_repeat), 0), 2) AS repeated_revenue,
  round(coalesce(sum(amount) FILTER (NOT is_repeat), 0), 2) AS net_revenue,
  round(coalesce(sum(amount) FILTER (NOT is_repeat AND amount > 0), 0), 2) AS charges,
  round(coalesce(sum(amount) FILTER (NOT is_repeat AND amount < 0), 0), 2) AS refunds
FROM marked
GROUP BY ALL
