WITH numbers AS (
  SELECT
    source_file,
    unnest(['passenger_count', 'ratecodeid', 'payment_type']) AS column_name,
    unnest([passenger_count, ratecodeid, payment_type]) AS cell
  FROM green_raw
),
times AS (
  SELECT
    source_file,
    unnest(['lpep_pickup_datetime', 'lpep_dropoff_datetime']) AS column_name,
    trim(unnest([lpep_pickup_datetime, lpep_dropoff_datetime])) AS cell
  FROM green_raw
),
judged AS (
  SELECT source_file, column_name, CASE
    WHEN cell IS NULL OR isnan(cell) THEN 'missing'
    WHEN try_cast(cell AS BIGINT) = cell THEN 'converted'
  END AS verdict
  FROM numbers
  UNION ALL
  SELECT source_file, column_name, CASE
    WHEN cell IS NULL OR cell = '' THEN 'missing'
    WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
      AND try_cast(cell AS TIMESTAMP) IS NOT NULL THEN 'converted'
  END
  FROM times
)
SELECT
  source_file,
  column_name,
  count(*) FILTER (verdict = 'missing') AS missing_values,
  count(*) FILTER (verdict = 'converted') AS converted_values,
  count(*) FILTER (verdict IS NULL) AS failed_values
FROM judged
GROUP BY ALL
