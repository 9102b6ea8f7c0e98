-- Staged trips failing any cleaning rule, with the failed rule names in rule order.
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
rules AS (
  SELECT *,
         coalesce(pickup_ts < dropoff_ts, false) AS p_time_order,
         coalesce(trip_distance BETWEEN 0 AND 200, false) AS p_distance_range,
         coalesce(total_amount BETWEEN -50 AND 1000, false) AS p_amount_range
  FROM staged
)
SELECT VendorID, pickup_ts, dropoff_ts, passenger_count, trip_distance, RatecodeID, PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, tolls_amount, total_amount,
       list_filter([CASE WHEN NOT p_time_order THEN 'time_order' END,
                    CASE WHEN NOT p_distance_range THEN 'distance_range' END,
                    CASE WHEN NOT p_amount_range THEN 'amount_range' END], lambda x: x IS NOT NULL) AS failed_rules
FROM rules
WHERE NOT (p_time_order AND p_distance_range AND p_amount_range)
