SELECT row_id, column_name, source_file
FROM (
  SELECT row_id, source_file, unnest([
    CASE WHEN lpep_pickup_datetime IS NULL THEN 'lpep_pickup_datetime' END,
    CASE WHEN trip_distance IS NULL OR isnan(trip_distance) THEN 'trip_distance' END,
    CASE WHEN pulocationid IS NULL THEN 'pulocationid' END,
    CASE WHEN dolocationid IS NULL THEN 'dolocationid' END,
    CASE WHEN tip_amount IS NULL OR isnan(tip_amount) THEN 'tip_amount' END,
    CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 'total_amount' END
  ]) AS column_name
  FROM green_trips
)
WHERE column_name IS NOT NULL
