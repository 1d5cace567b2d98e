WITH RECURSIVE routes AS (
  SELECT pulocationid, dolocationid, count(*) AS trips FROM green_trips WHERE pulocationid <> dolocationid GROUP BY ALL
),
main AS (
  SELECT pulocationid AS locationid, first(dolocationid ORDER BY trips DESC, dolocationid) AS main_destination
  FROM routes
  GROUP BY ALL
),
links (one, other) AS (
  SELECT locationid, main_destination FROM main UNION SELECT main_destination, locationid FROM main
),
reach (locationid, reached) AS (
  SELECT id, id FROM (SELECT DISTINCT unnest([pulocationid, dolocationid]) AS id FROM routes)
  UNION
  SELECT locationid, other FROM reach JOIN links ON one = reached
)
SELECT locationid, main_destination, min(reached) AS catchment_id, count(*) AS catchment_size
FROM reach LEFT JOIN main USING (locationid)
GROUP BY ALL
