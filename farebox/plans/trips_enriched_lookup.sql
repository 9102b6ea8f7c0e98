-- Clean trips named from the latest raw lookup snapshot.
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
lk AS (
  SELECT DISTINCT
         CASE WHEN regexp_full_match(regexp_replace(LocationID, '^\s+|\s+$', '', 'g'), '[0-9]+')
              THEN TRY_CAST(regexp_replace(LocationID, '^\s+|\s+$', '', 'g') AS INTEGER) END AS location_id,
         Zone AS zone_name, Borough AS borough, service_zone
  FROM zone_lookup_raw
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM zone_lookup_raw)
),
zones AS (SELECT location_id, zone_name, borough FROM lk WHERE location_id IS NOT NULL),
enriched AS (
  SELECT c.*, p.zone_name AS pickup_zone, p.borough AS pickup_borough,
         d.zone_name AS dropoff_zone, d.borough AS dropoff_borough
  FROM clean c
  LEFT JOIN zones p ON c.PULocationID = p.location_id
  LEFT JOIN zones d ON c.DOLocationID = d.location_id
)
SELECT VendorID, pickup_ts, dropoff_ts, passenger_count, trip_distance, RatecodeID, PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, tolls_amount, total_amount, trip_minutes, pickup_zone, pickup_borough, dropoff_zone, dropoff_borough FROM enriched
