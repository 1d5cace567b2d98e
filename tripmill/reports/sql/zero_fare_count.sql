SELECT count(*) AS trip_count
FROM yellow_trips
WHERE source_file GLOB 'yellow_tripdata_2024-*.parquet' AND fare_amount = 0
