SELECT
  pulocationid,
  row_number() OVER (PARTITION BY pulocationid ORDER BY count(*) DESC, dolocationid) AS place,
  dolocationid,
  count(*) AS trip_count,
  count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS trip_share
FROM yellow_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY place <= 3
