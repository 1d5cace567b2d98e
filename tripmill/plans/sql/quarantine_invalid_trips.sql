SELECT *, if(verdict = 'ok', 'clean', 'quarantine') AS destination
FROM (
  SELECT row_id, CASE
    WHEN lpep_pickup_datetime IS NULL OR lpep_dropoff_datetime IS NULL THEN 'missing_time'
    WHEN lpep_dropoff_datetime < lpep_pickup_datetime THEN 'negative_duration'
    WHEN trip_distance IS NULL OR isnan(trip_distance) OR trip_distance < 0 OR trip_distance >= 100 THEN 'bad_distance'
    WHEN NOT EXISTS (FROM zones WHERE locationid = pulocationid)
      OR NOT EXISTS (FROM zones WHERE locationid = dolocationid) THEN 'unknown_zone'
    ELSE 'ok'
  END AS verdict
  FROM green_trips
)
