SELECT
  tpep_pickup_datetime::DATE AS pickup_date,
  pulocationid,
  count(*) AS trip_count,
  round(sum(if(isnan(total_amount), NULL, total_amount)), 2) AS revenue
FROM (
  FROM yellow_trips WHERE source_file NOT IN (SELECT source_file FROM yellow_redelivery)
  UNION ALL BY NAME
  FROM yellow_redelivery
)
GROUP BY ALL
