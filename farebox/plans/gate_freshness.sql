-- Freshness checkpoint: lag of the newest pickup not after 2024-04-01 06:00 against 24 hours.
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
n AS (SELECT max(pickup_ts) AS newest_pickup_ts FROM staged WHERE pickup_ts <= TIMESTAMP '2024-04-01 06:00:00')
SELECT newest_pickup_ts,
       CAST(floor(date_diff('microsecond', newest_pickup_ts, TIMESTAMP '2024-04-01 06:00:00') / 1000000.0) AS BIGINT) AS lag_seconds,
       coalesce(date_diff('microsecond', newest_pickup_ts, TIMESTAMP '2024-04-01 06:00:00') <= 24 * 3600 * 1000000::BIGINT, false) AS passed
FROM n
