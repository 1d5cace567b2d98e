WITH pickups AS (
  SELECT
    pulocationid,
    lpep_pickup_datetime AS pickup,
    pickup > lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup) + INTERVAL 15 MINUTE AS after_lull
  FROM green_trips
  WHERE lpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
)
SELECT pulocationid, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS trip_count
FROM (SELECT *, count(*) FILTER (after_lull) OVER (PARTITION BY pulocationid ORDER BY pickup) AS spell FROM pickups)
GROUP BY pulocationid, spell
