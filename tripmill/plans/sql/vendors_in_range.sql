SELECT DISTINCT unnest(['partitioned', 'plain']) AS layout, vendorid
FROM yellow_trips
WHERE source_file GLOB 'yellow_tripdata_2024-*.parquet'
  AND tpep_dropoff_datetime::DATE BETWEEN '2024-03-01' AND '2024-03-15'
