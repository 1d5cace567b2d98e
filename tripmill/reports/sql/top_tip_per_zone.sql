SELECT DISTINCT
  date_trunc('month', lpep_pickup_datetime)::DATE AS pickup_month,
  pulocationid,
  dolocationid,
  zone_name,
  tip_amount AS top_tip
FROM green_trips JOIN zones ON locationid = dolocationid
WHERE lpep_pickup_datetime IS NOT NULL
  AND tip_amount > 0 AND NOT isnan(tip_amount)
  AND pulocationid IN (SELECT locationid FROM zones)
QUALIFY rank() OVER (PARTITION BY pickup_month, pulocationid ORDER BY tip_amount DESC) = 1
