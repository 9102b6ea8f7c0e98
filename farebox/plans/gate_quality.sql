-- Quality checkpoint: each rule's pass rate against the minimum rate 0.95.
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
),
rates AS (
SELECT  r.rule, count(*) AS total_rows,
       CAST(sum(CASE WHEN r.ok THEN 1 ELSE 0 END) AS BIGINT) AS pass_rows,
       CAST(sum(CASE WHEN r.ok THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS pass_rate
FROM (
  SELECT  'time_order' AS rule, p_time_order AS ok FROM rules
  UNION ALL SELECT  'distance_range', p_distance_range FROM rules
  UNION ALL SELECT  'amount_range', p_amount_range FROM rules
) r
GROUP BY ALL
),
all_rules AS (SELECT * FROM (VALUES ('time_order'), ('distance_range'), ('amount_range')) v(rule))
SELECT a.rule, coalesce(r.total_rows, 0) AS total_rows, r.pass_rows, r.pass_rate, 0.95 AS min_rate,
       coalesce(r.pass_rate >= 0.95, false) AS passed
FROM all_rules a LEFT JOIN rates r USING (rule)
