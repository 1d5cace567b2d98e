WITH months AS (
  SELECT '2024-0' || range AS source_month, 'yellow_tripdata_' || source_month || '.parquet' AS file_name
  FROM range(1, 7)
),
counts AS (
  SELECT
    source_month,
    (SELECT count(*) FROM yellow_redelivery WHERE source_file = file_name) AS redelivered_rows,
    (SELECT count(*) FROM yellow_trips WHERE source_file = file_name) AS landed_rows
  FROM months
)
SELECT
  source_month,
  coalesce(nullif(redelivered_rows, 0), landed_rows) AS source_rows,
  landed_rows,
  CASE
    WHEN source_rows = 0 THEN 'missing'
    WHEN landed_rows = 0 THEN 'not_landed'
    WHEN source_rows <> landed_rows THEN 'mismatch'
    ELSE 'ok'
  END AS status
FROM counts
