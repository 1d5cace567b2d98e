SELECT pulocationid, dolocationid, destination.zone_name, if(isnan(tip_amount), NULL, tip_amount) AS tip_amount
FROM green_trips
JOIN zones AS origin ON origin.locationid = pulocationid
JOIN zones AS destination ON destination.locationid = dolocationid
WHERE lpep_pickup_datetime >= '2025-11-01' AND lpep_pickup_datetime < '2025-12-01' AND pulocationid = 74
ORDER BY 4 DESC NULLS FIRST
