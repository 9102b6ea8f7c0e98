-- Version 1 of every accepted zone of the earliest lookup day.
WITH norm AS (
  SELECT snapshot_date,
         CASE WHEN regexp_full_match(regexp_replace(LocationID, '^\s+|\s+$', '', 'g'), '[0-9]+')
              THEN TRY_CAST(regexp_replace(LocationID, '^\s+|\s+$', '', 'g') AS INTEGER) END AS zone_bk_location_id,
         Zone AS zone_name, Borough AS borough, service_zone,
         'scd2_delta_job' AS updated_by, 'daily refresh' AS change_reason
  FROM zone_lookup_raw
),
collapsed AS (
  SELECT snapshot_date, zone_bk_location_id, zone_name, borough, service_zone, count(*) AS copies
  FROM norm GROUP BY ALL
),
validated AS (
  SELECT *, CASE WHEN zone_bk_location_id IS NULL THEN 'null_key'
                 WHEN count(*) OVER (PARTITION BY snapshot_date, zone_bk_location_id) > 1 THEN 'conflict' END AS reject_reason
  FROM collapsed
),
acc AS (
  SELECT snapshot_date, zone_bk_location_id, zone_name, borough, service_zone,
         'scd2_delta_job' AS updated_by, 'daily refresh' AS change_reason
  FROM validated WHERE reject_reason IS NULL
),
dates AS (SELECT DISTINCT snapshot_date FROM norm)
SELECT zone_bk_location_id, zone_name, borough, service_zone, updated_by, change_reason, CAST(1 AS INTEGER) AS version,
       timezone('UTC', CAST(snapshot_date AS TIMESTAMP)) AS effective_from_ts, CAST(NULL AS TIMESTAMPTZ) AS effective_to_ts, true AS is_current
FROM acc WHERE snapshot_date = (SELECT min(snapshot_date) FROM dates)
