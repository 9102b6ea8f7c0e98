-- Staged trips picked up outside March 2024, per pickup month, with distinct records.
WITH staged AS (
  SELECT VendorID,
         CASE WHEN regexp_full_match(tpep_pickup_datetime, '\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\s*')
              THEN TRY_CAST(regexp_replace(tpep_pickup_datetime, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS pickup_ts,
         CASE WHEN regexp_full_match(tpep_dropoff_datetime, '\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\s*')
              THEN TRY_CAST(regexp_replace(tpep_dropoff_datetime, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS dropoff_ts,
         passenger_count, trip_distance, RatecodeID, PULocationID, DOLocationID, payment_type,
         fare_amount, tip_amount, tolls_amount, total_amount
  FROM taxi_trips_raw
),
SELECT CAST(date_trunc('month', pickup_ts) AS DATE) AS pickup_month, count(*) AS rows,
       count(DISTINCT (VendorID, pickup_ts, dropoff_ts, passenger_count, trip_distance, RatecodeID, PULocationID,
                       DOLocationID, payment_type, fare_amount, tip_amount, tolls_amount, total_amount)) AS distinct_rows
FROM staged
WHERE pickup_ts IS NOT NULL AND (pickup_ts < TIMESTAMP '2024-03-01 00:00:00' OR pickup_ts >= TIMESTAMP '2024-04-01 00:00:00')
GROUP BY ALL
