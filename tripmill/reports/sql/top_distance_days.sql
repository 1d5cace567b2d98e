SELECT lpep_pickup_datetime::DATE AS pickup_date, round(sum(trip_distance), 2) AS total_distance
FROM green_trips
WHERE trip_distance < 100 AND NOT isnan(trip_distance)
GROUP BY ALL
ORDER BY total_distance DESC, pickup_date NULLS LAST
LIMIT 5
