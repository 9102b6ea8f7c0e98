-- Clean trips and revenue under each live zone version that nobody approved.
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
pending AS (SELECT * FROM zone_history WHERE is_current AND approved_at IS NULL)
SELECT p.sk_zone_id, p.zone_bk_location_id, p.version, p.zone_name, p.created_by,
       count(*) FILTER (WHERE c.PULocationID = p.zone_bk_location_id) AS pickups,
       count(*) FILTER (WHERE c.DOLocationID = p.zone_bk_location_id) AS dropoffs,
       count(c.pickup_ts) AS trips, coalesce(sum(c.total_amount), 0.0) AS revenue
FROM pending p
LEFT JOIN clean c ON (c.PULocationID = p.zone_bk_location_id OR c.DOLocationID = p.zone_bk_location_id)
  AND timezone('UTC', p.effective_from_ts) <= c.pickup_ts
  AND (p.effective_to_ts IS NULL OR c.pickup_ts < timezone('UTC', p.effective_to_ts))
GROUP BY ALL
