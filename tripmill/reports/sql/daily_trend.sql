WITH trips AS (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, * FROM yellow_trips
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, * FROM green_trips
),
calendar AS (
  SELECT unnest(['yellow', 'green']) AS service, DATE '2020-01-01' + range::INTEGER AS pickup_date FROM range(366)
),
daily AS (
  SELECT calendar.*, count(pickup) AS trip_count, coalesce(round(sum(if(isnan(total_amount), NULL, total_amount)), 2), 0) AS revenue
  FROM calendar LEFT JOIN trips ON trips.service = calendar.service AND pickup::DATE = pickup_date
  GROUP BY ALL
)
SELECT
  *,
  avg(trip_count) OVER (PARTITION BY service ORDER BY pickup_date ROWS 6 PRECEDING) AS week_mean,
  round(sum(revenue) OVER (PARTITION BY service ORDER BY pickup_date), 2) AS revenue_to_date
FROM daily
