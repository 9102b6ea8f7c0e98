-- The history of the first lookup day with the current rows of changed keys closed at the second day.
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
d AS (SELECT snapshot_date AS d FROM dates ORDER BY snapshot_date LIMIT 1 OFFSET 1),
earlier AS (SELECT * FROM acc WHERE snapshot_date < (SELECT d FROM d)),
hist_lag AS (
  SELECT *, lag(zone_name) OVER w AS p_name, lag(borough) OVER w AS p_borough, lag(service_zone) OVER w AS p_sz,
         lag(snapshot_date) OVER w AS p_day
  FROM earlier WINDOW w AS (PARTITION BY zone_bk_location_id ORDER BY snapshot_date)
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
),
incoming AS (SELECT * FROM acc WHERE snapshot_date = (SELECT d FROM d)),
changes AS (
  SELECT i.zone_bk_location_id, i.zone_name, i.borough, i.service_zone, i.updated_by, i.change_reason,
         c.version AS prev_version, c.zone_bk_location_id IS NULL AS is_new,
         c.zone_bk_location_id IS NOT NULL AND NOT (i.zone_name IS NOT DISTINCT FROM c.zone_name
             AND i.borough IS NOT DISTINCT FROM c.borough
             AND coalesce(i.service_zone, '') = coalesce(c.service_zone, '')) AS is_changed
  FROM incoming i LEFT JOIN (SELECT * FROM hist WHERE is_current) c USING (zone_bk_location_id)
)
SELECT h.zone_bk_location_id, h.zone_name, h.borough, h.service_zone, h.updated_by, h.change_reason, h.version, h.effective_from_ts,
       CASE WHEN h.is_current AND k.zone_bk_location_id IS NOT NULL THEN timezone('UTC', CAST((SELECT d FROM d) AS TIMESTAMP)) ELSE h.effective_to_ts END AS effective_to_ts,
       CASE WHEN h.is_current AND k.zone_bk_location_id IS NOT NULL THEN false ELSE h.is_current END AS is_current
FROM hist h LEFT JOIN (SELECT DISTINCT zone_bk_location_id FROM changes WHERE is_changed) k USING (zone_bk_location_id)
