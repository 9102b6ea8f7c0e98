-- Governance checkpoints of a run: freshness, rule pass rates, pending approvals, audit completeness, all.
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
expected AS (
  SELECT CAST(zone_bk_location_id AS VARCHAR) AS record_bk,
         CASE WHEN rollback_of_version IS NOT NULL THEN 'ROLLBACK' ELSE 'UPSERT' END AS action, version,
         CASE WHEN version = 1 THEN 'created:1' ELSE 'new:' || CAST(version AS VARCHAR) END AS token
  FROM zone_history
  UNION ALL
  SELECT CAST(zone_bk_location_id AS VARCHAR), 'APPROVE', version, 'sk:' || sk_zone_id
  FROM zone_history WHERE approved_at IS NOT NULL
),
ids AS (
  SELECT audit_id, count(*) AS rows, first(record_bk) AS record_bk, first(action) AS action, first(details) AS details
  FROM version_audit GROUP BY audit_id
),
parsed AS (
  SELECT *, CASE WHEN json_valid(details) AND json_type(details) = 'OBJECT' THEN details END AS j FROM ids
),
audits AS (
  SELECT audit_id, rows, record_bk, action,
         coalesce(TRY_CAST(j ->> 'new_version' AS INTEGER), TRY_CAST(j ->> 'created_version' AS INTEGER),
                  TRY_CAST(j ->> 'approved_version' AS INTEGER)) AS version,
         CASE WHEN action = 'APPROVE' THEN 'sk:' || (j ->> 'sk')
              WHEN action = 'UPSERT' AND TRY_CAST(j ->> 'created_version' AS INTEGER) IS NOT NULL
                   THEN 'created:' || CAST(TRY_CAST(j ->> 'created_version' AS INTEGER) AS VARCHAR)
              ELSE 'new:' || CAST(TRY_CAST(j ->> 'new_version' AS INTEGER) AS VARCHAR) END AS token
  FROM parsed
),
missing AS (
  SELECT count(*) AS n FROM expected e
  WHERE NOT EXISTS (SELECT 1 FROM audits a WHERE a.record_bk = e.record_bk AND a.action = e.action AND a.token = e.token)
),
fresh AS (
  SELECT date_diff('microsecond', max(pickup_ts), TIMESTAMP '2024-04-01 06:00:00') AS us
  FROM staged WHERE pickup_ts <= TIMESTAMP '2024-04-01 06:00:00'
),
rates AS (
  SELECT count(*) AS total,
         sum(CASE WHEN coalesce(pickup_ts < dropoff_ts, false) THEN 1 ELSE 0 END) AS t,
         sum(CASE WHEN coalesce(trip_distance BETWEEN 0 AND 200, false) THEN 1 ELSE 0 END) AS d,
         sum(CASE WHEN coalesce(total_amount BETWEEN -50 AND 1000, false) THEN 1 ELSE 0 END) AS a
  FROM staged
),
pending AS (SELECT count(*) AS n FROM zone_history WHERE is_current AND approved_at IS NULL),
six AS (
  SELECT 'freshness' AS checkpoint, CAST(floor(us / 1000000.0) AS DOUBLE) AS value, coalesce(us <= 24 * 3600 * 1000000::BIGINT, false) AS passed FROM fresh
  UNION ALL SELECT 'time_order', CAST(t AS DOUBLE) / total, coalesce(CAST(t AS DOUBLE) / total >= 0.95, false) FROM rates
  UNION ALL SELECT 'distance_range', CAST(d AS DOUBLE) / total, coalesce(CAST(d AS DOUBLE) / total >= 0.95, false) FROM rates
  UNION ALL SELECT 'amount_range', CAST(a AS DOUBLE) / total, coalesce(CAST(a AS DOUBLE) / total >= 0.95, false) FROM rates
  UNION ALL SELECT 'pending_approvals', CAST(n AS DOUBLE), n = 0 FROM pending
  UNION ALL SELECT 'audit_complete', CAST(n AS DOUBLE), n = 0 FROM missing
)
SELECT * FROM six
UNION ALL SELECT 'all', CAST(NULL AS DOUBLE), bool_and(passed) FROM six
