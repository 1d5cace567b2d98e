SELECT
  *,
  (SELECT count(*) FROM yellow_trips WHERE tpep_pickup_datetime >= start_time AND tpep_pickup_datetime < end_time)
    AS yellow_count,
  (SELECT count(*) FROM green_trips WHERE lpep_pickup_datetime >= start_time AND lpep_pickup_datetime < end_time)
    AS green_count
FROM (VALUES
  ('november', TIMESTAMP '2025-11-01', TIMESTAMP '2025-12-01'),
  ('one_day', TIMESTAMP '2025-11-18', TIMESTAMP '2025-11-19'),
  ('year_2020', TIMESTAMP '2020-01-01', TIMESTAMP '2021-01-01'),
  ('early_march', TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-16'),
  ('unset', TIMESTAMP '2024-01-01', NULL)
) AS periods (period_name, start_time, end_time)
