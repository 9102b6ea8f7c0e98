-- Staged trip records that arrive more than once, with their copy count.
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
SELECT VendorID, pickup_ts, dropoff_ts, passenger_count, trip_distance, RatecodeID, PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, tolls_amount, total_amount, count(*) AS copies FROM staged GROUP BY ALL HAVING count(*) > 1
