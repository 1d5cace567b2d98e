WITH staged_trips AS (
  SELECT row_id, pulocationid, if(isnan(total_amount), NULL, total_amount) AS total_amount
  FROM (FROM yellow_trips UNION ALL BY NAME FROM green_trips)
),
zone_list AS (SELECT DISTINCT * FROM zones),
zoned_trips AS (FROM staged_trips JOIN zone_list ON locationid = pulocationid),
zone_totals AS (SELECT DISTINCT pulocationid, zone_name FROM zoned_trips),
cells AS (
  SELECT 'staged_trips' AS model, 'pulocationid' AS column_name, pulocationid::VARCHAR AS value FROM staged_trips
  UNION ALL SELECT 'staged_trips', 'total_amount', total_amount::VARCHAR FROM staged_trips
  UNION ALL SELECT 'zone_list', 'locationid', locationid::VARCHAR FROM zone_list
  UNION ALL SELECT 'zoned_trips', 'row_id', row_id::VARCHAR FROM zoned_trips
  UNION ALL SELECT 'zone_totals', 'zone_name', zone_name FROM zone_totals
  UNION ALL SELECT 'zone_totals', 'pulocationid', pulocationid::VARCHAR FROM zone_totals
),
counted AS (SELECT *, count(*) AS copies FROM cells GROUP BY ALL),
declared (model, column_name, check_name, model_kind) AS (
  VALUES
    ('staged_trips', 'pulocationid', 'not_null', 'view'),
    ('staged_trips', 'total_amount', 'not_null', 'view'),
    ('zone_list', 'locationid', 'unique', 'table'),
    ('zone_list', 'locationid', 'not_null', 'table'),
    ('zoned_trips', 'row_id', 'unique', 'table'),
    ('zoned_trips', 'row_id', 'not_null', 'table'),
    ('zone_totals', 'zone_name', 'unique', 'view'),
    ('zone_totals', 'zone_name', 'not_null', 'view'),
    ('zone_totals', 'pulocationid', 'unique', 'view')
)
SELECT
  declared.*,
  coalesce(sum(copies), 0)::BIGINT AS model_rows,
  CASE check_name
    WHEN 'unique' THEN count(value) FILTER (copies > 1)
    ELSE coalesce(sum(copies) FILTER (value IS NULL), 0)
  END::BIGINT AS failures,
  failures = 0 AS passed
FROM declared LEFT JOIN counted USING (model, column_name)
GROUP BY model, column_name, check_name, model_kind
