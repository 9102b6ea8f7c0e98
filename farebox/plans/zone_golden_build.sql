-- Locations with the golden zone they form by matching names and boroughs.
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
governed AS (
  SELECT zone_bk_location_id AS location_id, any_value(zone_name) AS zone_name, any_value(borough) AS borough, 'governed' AS source
  FROM zone_history WHERE is_current AND approved_at IS NOT NULL GROUP BY ALL HAVING count(*) = 1
),
located AS (
  SELECT * FROM governed
  UNION ALL
  SELECT zone_bk_location_id, zone_name, borough, 'lookup' FROM validated
  WHERE reject_reason IS NULL AND snapshot_date = (SELECT max(snapshot_date) FROM zone_lookup_raw)
    AND zone_bk_location_id NOT IN (SELECT location_id FROM governed)
),
canon AS (
  SELECT *, lower(regexp_replace(trim(zone_name, ' '), ' +', ' ', 'g')) AS n, lower(regexp_replace(trim(borough, ' '), ' +', ' ', 'g')) AS b FROM located
),
grouped AS (
  SELECT *, CASE WHEN coalesce(n, '') = '' OR coalesce(b, '') = '' THEN location_id ELSE min(location_id) OVER (PARTITION BY n, b) END AS lowest FROM canon
)
SELECT g.location_id, CAST(g.lowest AS BIGINT) AS golden_zone_id, trim(l.zone_name, ' ') AS canonical_zone_name, trim(l.borough, ' ') AS borough, g.source
FROM grouped g JOIN located l ON l.location_id = g.lowest
