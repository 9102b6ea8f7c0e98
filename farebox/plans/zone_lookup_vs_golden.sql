-- Locations whose latest accepted lookup names and golden zone names disagree.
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
lk AS (
  SELECT zone_bk_location_id AS location_id, zone_name AS lookup_zone, borough AS lookup_borough
  FROM acc WHERE snapshot_date = (SELECT max(snapshot_date) FROM dates)
),
gd AS (
  SELECT DISTINCT m.location_id, g.canonical_zone_name AS golden_zone, g.borough AS golden_borough
  FROM (SELECT location_id, golden_zone_id FROM zone_crosswalk WHERE active_flag) m
  JOIN (SELECT * FROM zone_golden WHERE current_flag) g ON m.golden_zone_id = g.golden_zone_id
  WHERE g.canonical_zone_name IS NOT NULL
),
both_sides AS (
  SELECT coalesce(lk.location_id, gd.location_id) AS location_id, lookup_zone, lookup_borough, golden_zone, golden_borough,
         CASE WHEN gd.location_id IS NULL THEN 'missing_in_golden'
              WHEN lk.location_id IS NULL THEN 'missing_in_lookup'
              WHEN lookup_zone IS DISTINCT FROM golden_zone OR lookup_borough IS DISTINCT FROM golden_borough THEN 'differs' END AS issue
  FROM lk FULL JOIN gd ON lk.location_id = gd.location_id
)
SELECT * FROM both_sides WHERE issue IS NOT NULL
