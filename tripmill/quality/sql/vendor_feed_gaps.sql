SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM (
  SELECT
    vendorid,
    lag(tpep_dropoff_datetime) OVER (PARTITION BY vendorid ORDER BY tpep_dropoff_datetime) AS gap_start,
    tpep_dropoff_datetime AS gap_end
  FROM yellow_trips
  WHERE vendorid IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
)
WHERE gap_end > gap_start + INTERVAL 24 HOUR
