WITH trips AS (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, * FROM yellow_trips
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, * FROM green_trips
)
SELECT
  service,
  date_trunc('month', pickup)::DATE AS pickup_month,
  pulocationid,
  zone_name,
  count(*) AS trip_count,
  round(sum(if(isnan(fare_amount), NULL, fare_amount)), 2) AS fares,
  round(sum(if(isnan(tip_amount), NULL, tip_amount)), 2) AS tips,
  round(sum(if(isnan(total_amount), NULL, total_amount)), 2) AS revenue,
  avg(passenger_count) AS mean_passengers
FROM trips JOIN zones ON locationid = pulocationid
WHERE pickup IS NOT NULL
GROUP BY ALL
