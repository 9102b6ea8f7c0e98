-- Hours of March 2024 with less than half of a vendor's usual trips for the hour of day.
WITH staged AS (
  SELECT DISTINCT VendorID,
         CASE WHEN regexp_full_match(tpep_pickup_datetime, '\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\s*')
              THEN TRY_CAST(regexp_replace(tpep_pickup_datetime, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS pickup_ts,
         CASE WHEN regexp_full_match(tpep_dropoff_datetime, '\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\s*')
              THEN TRY_CAST(regexp_replace(tpep_dropoff_datetime, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS dropoff_ts,
         passenger_count, trip_distance, RatecodeID, PULocationID, DOLocationID, payment_type,
         fare_amount, tip_amount, tolls_amount, total_amount
  FROM taxi_trips_raw
),
own AS (
  SELECT VendorID, date_trunc('hour', pickup_ts) AS hour_start FROM staged
  WHERE pickup_ts >= TIMESTAMP '2024-03-01 00:00:00' AND pickup_ts < TIMESTAMP '2024-04-01 00:00:00'
),
hours AS (
  SELECT v.VendorID, h.hour_start
  FROM (SELECT DISTINCT VendorID FROM own) v,
       (SELECT unnest(generate_series(TIMESTAMP '2024-03-01 00:00:00', TIMESTAMP '2024-03-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start) h
),
counted AS (
  SELECT hours.VendorID, hours.hour_start, count(own.hour_start) AS trips
  FROM hours LEFT JOIN own ON own.VendorID IS NOT DISTINCT FROM hours.VendorID AND own.hour_start = hours.hour_start
  GROUP BY ALL
),
usual AS (
  SELECT *, CAST(median(trips) OVER (PARTITION BY VendorID, hour(hour_start)) AS DOUBLE) AS usual FROM counted
)
SELECT VendorID, hour_start, trips, usual FROM usual WHERE trips < usual / 2
