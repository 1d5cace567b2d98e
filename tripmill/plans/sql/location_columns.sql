SELECT pulocationid, dolocationid
FROM yellow_trips
WHERE source_file GLOB 'yellow_tripdata_2024-*.parquet'
