WITH records AS (
  SELECT true AS is_old, * FROM yellow_trips WHERE source_file IN (SELECT source_file FROM yellow_redelivery)
  UNION ALL BY NAME
  SELECT false AS is_old, * FROM yellow_redelivery WHERE source_file IN (SELECT source_file FROM yellow_trips)
),
copies AS (
  SELECT
    source_file,
    vendorid,
    tpep_pickup_datetime,
    tpep_dropoff_datetime,
    if(isnan(passenger_count), NULL, passenger_count) AS passenger_count,
    if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
    if(isnan(ratecodeid), NULL, ratecodeid) AS ratecodeid,
    store_and_fwd_flag,
    pulocationid,
    dolocationid,
    payment_type,
    if(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
    if(isnan(extra), NULL, extra) AS extra,
    if(isnan(mta_tax), NULL, mta_tax) AS mta_tax,
    if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
    if(isnan(tolls_amount), NULL, tolls_amount) AS tolls_amount,
    if(isnan(improvement_surcharge), NULL, improvement_surcharge) AS improvement_surcharge,
    if(isnan(total_amount), NULL, total_amount) AS total_amount,
    if(isnan(congestion_surcharge), NULL, congestion_surcharge) AS congestion_surcharge,
    count(*) FILTER (is_old) AS old_copies,
    count(*) FILTER (NOT is_old) AS new_copies
  FROM records
  GROUP BY ALL
)
SELECT
  source_file,
  tpep_pickup_datetime::DATE AS pickup_date,
  sum(least(old_copies, new_copies))::BIGINT AS unchanged_rows,
  sum(greatest(old_copies - new_copies, 0))::BIGINT AS removed_rows,
  sum(greatest(new_copies - old_copies, 0))::BIGINT AS added_rows
FROM copies
GROUP BY ALL
