SELECT pulocationid, zone_name, round(sum(if(isnan(total_amount), NULL, total_amount)), 2) AS revenue
FROM green_trips JOIN zones ON locationid = pulocationid
WHERE lpep_pickup_datetime::DATE = '2025-11-18'
GROUP BY ALL
ORDER BY revenue DESC NULLS FIRST
