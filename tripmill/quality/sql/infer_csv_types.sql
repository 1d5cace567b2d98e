WITH split AS (
  SELECT *, CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN [
    CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
    FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
  ] END AS fields
  FROM (
    SELECT source_file, line_id, line_text FROM yellow_csv_lines WHERE line_text <> ''
    UNION ALL
    SELECT source_file, NULL, header_line FROM csv_headers
  )
),
headers AS (SELECT source_file, fields AS names FROM split WHERE line_id IS NULL),
lines AS (SELECT source_file, line_id, fields FROM split WHERE line_id IS NOT NULL),
header_fields AS (
  SELECT source_file, generate_subscripts(names, 1) AS field_position, unnest(names) AS column_name, len(names) AS width
  FROM headers
),
cells AS (
  SELECT header_fields.*, fields[field_position] AS cell, CASE
    WHEN cell IS NULL OR cell IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL
    WHEN regexp_full_match(trim(cell), '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL THEN 'integer'
    WHEN regexp_full_match(trim(cell), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'decimal'
    ELSE 'text'
  END AS kind
  FROM header_fields LEFT JOIN lines ON lines.source_file = header_fields.source_file AND len(fields) = width
)
SELECT
  source_file,
  field_position,
  column_name,
  count(*) FILTER (kind = 'integer') AS integer_values,
  count(*) FILTER (kind = 'decimal') AS decimal_values,
  count(*) FILTER (kind = 'text') AS text_values,
  CASE WHEN text_values > 0 OR count(kind) = 0 THEN 'string' WHEN decimal_values > 0 THEN 'double' ELSE 'bigint' END
    AS inferred_type
FROM cells
GROUP BY source_file, field_position, column_name
