WITH cells AS (
  SELECT
    source_file,
    unnest([
      'vendorid', 'passenger_count', 'ratecodeid', 'payment_type', 'pulocationid',
      'trip_distance', 'fare_amount', 'tip_amount', 'total_amount'
    ]) AS column_name,
    unnest([vendorid, passenger_count, ratecodeid, payment_type, pulocationid] || [
      CASE WHEN isfinite(measure) THEN floor(2 * asinh(measure))::BIGINT END
      FOR measure IN [trip_distance, fare_amount, tip_amount, total_amount]
    ]) AS cell,
    weight
  FROM (SELECT *, 1 / count(*) OVER (PARTITION BY source_file) AS weight FROM yellow_trips)
),
pairs AS (
  SELECT source_file, lag(source_file) OVER (ORDER BY source_file) AS previous_file
  FROM (SELECT DISTINCT source_file FROM yellow_trips)
  QUALIFY previous_file IS NOT NULL
),
shares AS (
  SELECT
    pairs.*,
    column_name,
    cell,
    sum(if(cells.source_file = previous_file, 0, weight)) AS share_now,
    sum(if(cells.source_file = previous_file, weight, 0)) AS share_before
  FROM pairs JOIN cells ON cells.source_file IN (pairs.source_file, previous_file)
  GROUP BY ALL
)
SELECT
  source_file,
  column_name,
  previous_file,
  sum(abs(share_now - share_before)) / 2 AS shifted_share,
  sum(if(cell IS NULL, share_now, 0)) AS missing_share,
  sum(if(cell IS NULL, share_before, 0)) AS previous_missing_share
FROM shares
GROUP BY ALL
