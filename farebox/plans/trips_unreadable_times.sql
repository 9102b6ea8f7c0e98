-- Raw trip rows whose time text is present but unreadable.
WITH t AS (
  SELECT *,
         tpep_pickup_datetime IS NOT NULL AND NOT coalesce(
           regexp_full_match(tpep_pickup_datetime, '\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\s*')
           AND TRY_CAST(regexp_replace(tpep_pickup_datetime, '^\s+|\s+$', '', 'g') AS TIMESTAMP) IS NOT NULL, false) AS bad_pickup,
         tpep_dropoff_datetime IS NOT NULL AND NOT coalesce(
           regexp_full_match(tpep_dropoff_datetime, '\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\s*')
           AND TRY_CAST(regexp_replace(tpep_dropoff_datetime, '^\s+|\s+$', '', 'g') AS TIMESTAMP) IS NOT NULL, false) AS bad_dropoff
  FROM taxi_trips_raw
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, tolls_amount, total_amount,
       bad_pickup, bad_dropoff
FROM t WHERE bad_pickup OR bad_dropoff
