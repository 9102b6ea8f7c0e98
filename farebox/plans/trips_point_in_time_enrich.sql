-- Clean trips named by the governed zone version valid at pickup time (pickup read as UTC).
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
h AS (SELECT zone_bk_location_id, zone_name, borough, version, timezone('UTC', effective_from_ts) AS f,
              timezone('UTC', effective_to_ts) AS t FROM zone_history)
SELECT c.*, p.zone_name AS pickup_zone, p.borough AS pickup_borough, p.version AS pickup_version,
       d.zone_name AS dropoff_zone, d.borough AS dropoff_borough, d.version AS dropoff_version
FROM clean c
LEFT JOIN h p ON c.PULocationID = p.zone_bk_location_id AND p.f <= c.pickup_ts AND (p.t IS NULL OR c.pickup_ts < p.t)
LEFT JOIN h d ON c.DOLocationID = d.zone_bk_location_id AND d.f <= c.pickup_ts AND (d.t IS NULL OR c.pickup_ts < d.t)
