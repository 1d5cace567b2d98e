WITH counts AS (
  SELECT 'yellow_trips' AS table_name, *
  FROM (SELECT count(*) AS row_count, count(CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'
    THEN COLUMNS(*) END) FROM yellow_trips)
  UNPIVOT (non_null_count FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
  UNION ALL
  SELECT 'green_trips', *
  FROM (SELECT count(*) AS row_count, count(CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'
    THEN COLUMNS(*) END) FROM green_trips)
  UNPIVOT (non_null_count FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
)
SELECT
  table_name,
  column_name,
  ordinal_position::BIGINT - 1 AS column_position,
  CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END
    AS data_type,
  row_count,
  non_null_count
FROM counts JOIN information_schema.columns USING (table_name, column_name)
