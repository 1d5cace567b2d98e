SELECT *, count(*) AS n_records
FROM (SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid FROM yellow_trips)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
