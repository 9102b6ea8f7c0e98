-- Missing values, distinct values and range of every staged column.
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
SELECT 'VendorID' AS column_name, count(*) AS row_count, count(*) - count(VendorID) AS nulls, count(DISTINCT VendorID) AS distinct_values,
       CAST(min(VendorID) AS DOUBLE) AS min_number, CAST(max(VendorID) AS DOUBLE) AS max_number, CAST(NULL AS TIMESTAMP) AS min_ts, CAST(NULL AS TIMESTAMP) AS max_ts FROM staged
UNION ALL
SELECT 'pickup_ts' AS column_name, count(*) AS row_count, count(*) - count(pickup_ts) AS nulls, count(DISTINCT pickup_ts) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number, min(pickup_ts) AS min_ts, max(pickup_ts) AS max_ts FROM staged
UNION ALL
SELECT 'dropoff_ts' AS column_name, count(*) AS row_count, count(*) - count(dropoff_ts) AS nulls, count(DISTINCT dropoff_ts) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number, min(dropoff_ts) AS min_ts, max(dropoff_ts) AS max_ts FROM staged
UNION ALL
SELECT 'passenger_count' AS column_name, count(*) AS row_count, count(*) - count(passenger_count) AS nulls, count(DISTINCT passenger_count) AS distinct_values,
       CAST(min(passenger_count) AS DOUBLE) AS min_number, CAST(max(passenger_count) AS DOUBLE) AS max_number, CAST(NULL AS TIMESTAMP) AS min_ts, CAST(NULL AS TIMESTAMP) AS max_ts FROM staged
UNION ALL
SELECT 'trip_distance' AS column_name, count(*) AS row_count, count(*) - count(trip_distance) AS nulls, count(DISTINCT trip_distance) AS distinct_values,
       CAST(min(trip_distance) AS DOUBLE) AS min_number, CAST(max(trip_distance) AS DOUBLE) AS max_number, CAST(NULL AS TIMESTAMP) AS min_ts, CAST(NULL AS TIMESTAMP) AS max_ts FROM staged
UNION ALL
SELECT 'RatecodeID' AS column_name, count(*) AS row_count, count(*) - count(RatecodeID) AS nulls, count(DISTINCT RatecodeID) AS distinct_values,
       CAST(min(RatecodeID) AS DOUBLE) AS min_number, CAST(max(RatecodeID) AS DOUBLE) AS max_number, CAST(NULL AS TIMESTAMP) AS min_ts, CAST(NULL AS TIMESTAMP) AS max_ts FROM staged
UNION ALL
SELECT 'PULocationID' AS column_name, count(*) AS row_count, count(*) - count(PULocationID) AS nulls, count(DISTINCT PULocationID) AS distinct_values,
       CAST(min(PULocationID) AS DOUBLE) AS min_number, CAST(max(PULocationID) AS DOUBLE) AS max_number, CAST(NULL AS TIMESTAMP) AS min_ts, CAST(NULL AS TIMESTAMP) AS max_ts FROM staged
UNION ALL
SELECT 'DOLocationID' AS column_name, count(*) AS row_count, count(*) - count(DOLocationID) AS nulls, count(DISTINCT DOLocationID) AS distinct_values,
       CAST(min(DOLocationID) AS DOUBLE) AS min_number, CAST(max(DOLocationID) AS DOUBLE) AS max_number, CAST(NULL AS TIMESTAMP) AS min_ts, CAST(NULL AS TIMESTAMP) AS max_ts FROM staged
UNION ALL
SELECT 'payment_type' AS column_name, count(*) AS row_count, count(*) - count(payment_type) AS nulls, count(DISTINCT payment_type) AS distinct_values,
       CAST(min(payment_type) AS DOUBLE) AS min_number, CAST(max(payment_type) AS DOUBLE) AS max_number, CAST(NULL AS TIMESTAMP) AS min_ts, CAST(NULL AS TIMESTAMP) AS max_ts FROM staged
UNION ALL
SELECT 'fare_amount' AS column_name, count(*) AS row_count, count(*) - count(fare_amount) AS nulls, count(DISTINCT fare_amount) AS distinct_values,
       CAST(min(fare_amount) AS DOUBLE) AS min_number, CAST(max(fare_amount) AS DOUBLE) AS max_number, CAST(NULL AS TIMESTAMP) AS min_ts, CAST(NULL AS TIMESTAMP) AS max_ts FROM staged
UNION ALL
SELECT 'tip_amount' AS column_name, count(*) AS row_count, count(*) - count(tip_amount) AS nulls, count(DISTINCT tip_amount) AS distinct_values,
       CAST(min(tip_amount) AS DOUBLE) AS min_number, CAST(max(tip_amount) AS DOUBLE) AS max_number, CAST(NULL AS TIMESTAMP) AS min_ts, CAST(NULL AS TIMESTAMP) AS max_ts FROM staged
UNION ALL
SELECT 'tolls_amount' AS column_name, count(*) AS row_count, count(*) - count(tolls_amount) AS nulls, count(DISTINCT tolls_amount) AS distinct_values,
       CAST(min(tolls_amount) AS DOUBLE) AS min_number, CAST(max(tolls_amount) AS DOUBLE) AS max_number, CAST(NULL AS TIMESTAMP) AS min_ts, CAST(NULL AS TIMESTAMP) AS max_ts FROM staged
UNION ALL
SELECT 'total_amount' AS column_name, count(*) AS row_count, count(*) - count(total_amount) AS nulls, count(DISTINCT total_amount) AS distinct_values,
       CAST(min(total_amount) AS DOUBLE) AS min_number, CAST(max(total_amount) AS DOUBLE) AS max_number, CAST(NULL AS TIMESTAMP) AS min_ts, CAST(NULL AS TIMESTAMP) AS max_ts FROM staged
