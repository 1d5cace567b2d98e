SELECT 'yellow' AS service, count(*) AS trip_count FROM yellow_trips WHERE year(tpep_pickup_datetime) = 2020
UNION ALL
SELECT 'green', count(*) FROM green_trips WHERE year(lpep_pickup_datetime) = 2020
