WITH fares AS (
  SELECT row_id, pulocationid, dolocationid, fare_amount FROM yellow_trips WHERE isfinite(fare_amount) AND fare_amount > 0
),
quartiles AS (
  SELECT
    pulocationid,
    dolocationid,
    list(fare_amount ORDER BY fare_amount)[(count(*) + 3) // 4] AS lower_quartile,
    list(fare_amount ORDER BY fare_amount)[(3 * count(*) + 3) // 4] AS upper_quartile
  FROM fares
  GROUP BY ALL
  HAVING count(*) >= 10
)
SELECT *
FROM fares JOIN quartiles USING (pulocationid, dolocationid)
WHERE round(fare_amount * 100) < 4 * round(lower_quartile * 100) - 3 * round(upper_quartile * 100)
  OR round(fare_amount * 100) > 4 * round(upper_quartile * 100) - 3 * round(lower_quartile * 100)
