SELECT
  source_file,
  count(*) FILTER (trip_month < file_month) AS before_month,
  count(*) FILTER (trip_month = file_month) AS in_month,
  count(*) FILTER (trip_month > file_month) AS after_month,
  count(*) FILTER (trip_month IS NULL) AS no_time,
  min(tpep_pickup_datetime) AS first_pickup,
  max(tpep_pickup_datetime) AS last_pickup
FROM (SELECT *, source_file[17:23] AS file_month, strftime(tpep_pickup_datetime, '%Y-%m') AS trip_month FROM yellow_trips)
WHERE regexp_full_match(source_file, 'yellow_tripdata_\d{4}-(0[1-9]|1[0-2])\.parquet')
GROUP BY ALL
