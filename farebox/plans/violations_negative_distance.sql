-- First ten staged trips with a negative distance, in column order.
WITH staged AS (
  SELECT VendorID,
         CASE WHEN regexp_full_match(tpep_pickup_datetime, '\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\s*')
              THEN TRY_CAST(regexp_replace(tpep_pickup_datetime, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS pickup_ts,
         CASE WHEN regexp_full_match(tpep_dropoff_datetime, '\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\s*')
              THEN TRY_CAST(regexp_replace(tpep_dropoff_datetime, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS dropoff_ts,
         passenger_count, trip_distance, RatecodeID, PULocationID, DOLocationID, payment_type,
         fare_amount, tip_amount, tolls_amount, total_amount
  FROM taxi_trips_raw
)
SELECT * FROM staged WHERE trip_distance < 0 ORDER BY VendorID NULLS FIRST, pickup_ts NULLS FIRST, dropoff_ts NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST, RatecodeID NULLS FIRST, PULocationID NULLS FIRST, DOLocationID NULLS FIRST, payment_type NULLS FIRST, fare_amount NULLS FIRST, tip_amount NULLS FIRST, tolls_amount NULLS FIRST, total_amount NULLS FIRST LIMIT 10
