WITH lags AS (
  SELECT
    source_file,
    epoch_us(max(tpep_pickup_datetime) OVER (PARTITION BY source_file ORDER BY row_id))
      - epoch_us(tpep_pickup_datetime) AS micros
  FROM yellow_trips
  WHERE tpep_pickup_datetime IS NOT NULL
)
SELECT
  source_file,
  count(*) AS trip_count,
  count(*) FILTER (micros > 0) AS late_rows,
  count(*) FILTER (micros > 3600000000) AS over_hour,
  count(*) FILTER (micros > 86400000000) AS over_day,
  max(micros) / 1e6 AS max_lag_seconds
FROM lags
GROUP BY ALL
