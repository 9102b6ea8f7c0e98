-- Keys that appeared, disappeared or changed between consecutive lookup days.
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
pairs AS (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_d FROM dates),
n AS (SELECT p.d, a.* EXCLUDE (snapshot_date) FROM acc a JOIN pairs p ON a.snapshot_date = p.d WHERE p.prev_d IS NOT NULL),
o AS (SELECT p.d, a.* EXCLUDE (snapshot_date) FROM acc a JOIN pairs p ON a.snapshot_date = p.prev_d)
SELECT coalesce(n.d, o.d) AS snapshot_date, coalesce(n.zone_bk_location_id, o.zone_bk_location_id) AS zone_bk_location_id,
       CASE WHEN o.zone_bk_location_id IS NULL THEN 'new' WHEN n.zone_bk_location_id IS NULL THEN 'missing' ELSE 'changed' END AS change_type,
       o.zone_name AS old_zone_name, n.zone_name AS new_zone_name, o.borough AS old_borough, n.borough AS new_borough,
       o.service_zone AS old_service_zone, n.service_zone AS new_service_zone
FROM n FULL JOIN o ON n.d = o.d AND n.zone_bk_location_id = o.zone_bk_location_id
WHERE o.zone_bk_location_id IS NULL OR n.zone_bk_location_id IS NULL
   OR NOT (n.zone_name IS NOT DISTINCT FROM o.zone_name AND n.borough IS NOT DISTINCT FROM o.borough
           AND coalesce(n.service_zone, '') = coalesce(o.service_zone, ''))
