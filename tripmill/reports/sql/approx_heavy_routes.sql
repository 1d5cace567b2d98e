SELECT pulocationid, dolocationid, count(*) AS trip_estimate
FROM yellow_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY count(*) * 200 >= sum(count(*)) OVER ()
