SELECT
  ['pair', 'origin', NULL, 'all'][grouping(origin.borough, destination.borough) + 1] AS grain,
  origin.borough AS pickup_borough,
  destination.borough AS dropoff_borough,
  count(*) AS trip_count,
  round(sum(if(isnan(total_amount), NULL, total_amount)), 2) AS revenue
FROM yellow_trips
JOIN zones AS origin ON origin.locationid = pulocationid
JOIN zones AS destination ON destination.locationid = dolocationid
GROUP BY ROLLUP (origin.borough, destination.borough)
