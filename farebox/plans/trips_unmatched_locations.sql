-- Location ids of clean trips the golden zone tables cannot name, per role, with trips.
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
clean AS (
  SELECT *, CAST(date_diff('microsecond', pickup_ts, dropoff_ts) AS DOUBLE) / 60000000.0 AS trip_minutes
  FROM staged
  WHERE coalesce(pickup_ts < dropoff_ts, false)
    AND coalesce(trip_distance BETWEEN 0 AND 200, false)
    AND coalesce(total_amount BETWEEN -50 AND 1000, false)
),
zones AS (
  SELECT m.location_id, m.golden_zone_id, g.canonical_zone_name AS zone_name, g.borough
  FROM (SELECT location_id, golden_zone_id FROM zone_crosswalk WHERE active_flag) m
  LEFT JOIN (SELECT * FROM zone_golden WHERE current_flag) g ON m.golden_zone_id = g.golden_zone_id
),
named AS (SELECT DISTINCT location_id FROM zones WHERE zone_name IS NOT NULL)
SELECT 'pickup' AS role, PULocationID AS location_id, count(*) AS trips FROM clean
WHERE PULocationID IS NULL OR PULocationID NOT IN (SELECT location_id FROM named) GROUP BY ALL
UNION ALL
SELECT 'dropoff', DOLocationID, count(*) FROM clean
WHERE DOLocationID IS NULL OR DOLocationID NOT IN (SELECT location_id FROM named) GROUP BY ALL
