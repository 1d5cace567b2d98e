SELECT lpep_pickup_datetime::DATE AS pickup_date, row_id, trip_distance, pulocationid, dolocationid
FROM green_trips
WHERE lpep_pickup_datetime IS NOT NULL AND trip_distance < 100 AND NOT isnan(trip_distance)
QUALIFY row_number() OVER (PARTITION BY pickup_date ORDER BY trip_distance DESC, row_id) = 1
