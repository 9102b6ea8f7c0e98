-- The snapshot history after the daily refresh of the latest lookup day.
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
dates AS (SELECT DISTINCT snapshot_date FROM norm),
hist_lag AS (
  SELECT *, lag(zone_name) OVER w AS p_name, lag(borough) OVER w AS p_borough, lag(service_zone) OVER w AS p_sz,
         lag(snapshot_date) OVER w AS p_day
  FROM acc WINDOW w AS (PARTITION BY zone_bk_location_id ORDER BY snapshot_date)
),
hist_starts AS (
  SELECT zone_bk_location_id, zone_name, borough, service_zone, updated_by, change_reason,
         CAST(row_number() OVER (PARTITION BY zone_bk_location_id ORDER BY snapshot_date) AS INTEGER) AS version,
         timezone('UTC', CAST(snapshot_date AS TIMESTAMP)) AS effective_from_ts
  FROM hist_lag
  WHERE p_day IS NULL OR NOT (zone_name IS NOT DISTINCT FROM p_name AND borough IS NOT DISTINCT FROM p_borough
                              AND coalesce(service_zone, '') = coalesce(p_sz, ''))
),
hist AS (
  SELECT zone_bk_location_id, zone_name, borough, service_zone, updated_by, change_reason, version, effective_from_ts,
         lead(effective_from_ts) OVER (PARTITION BY zone_bk_location_id ORDER BY version) AS effective_to_ts,
         lead(effective_from_ts) OVER (PARTITION BY zone_bk_location_id ORDER BY version) IS NULL AS is_current
  FROM hist_starts
)
SELECT * FROM hist
