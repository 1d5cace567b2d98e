SELECT
  source_file,
  lpep_pickup_datetime::DATE AS pickup_date,
  count(*) AS stored_rows,
  count(DISTINCT row_id) AS source_records,
  round(sum(if(isnan(total_amount), NULL, total_amount)), 2) AS revenue
FROM green_trips
JOIN (SELECT 'green_tripdata_2025-' || unnest([10, 11, 11]) || '.parquet' AS source_file) USING (source_file)
GROUP BY ALL
