-- Pass rate over staged trips of the rule: total within [-50, 1000]; NULL fails.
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
SELECT count(*) AS total_rows,
       CAST(sum(CASE WHEN coalesce(total_amount BETWEEN -50 AND 1000, false) THEN 1 ELSE 0 END) AS BIGINT) AS pass_rows,
       CAST(sum(CASE WHEN coalesce(total_amount BETWEEN -50 AND 1000, false) THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS pass_rate
FROM staged
