SELECT
  row_id,
  row_number() OVER (ORDER BY if(isnan(tip_amount), NULL, tip_amount) DESC NULLS FIRST, row_id) AS sort_position,
  pulocationid,
  dolocationid,
  if(isnan(tip_amount), NULL, tip_amount) AS tip_amount
FROM yellow_trips
