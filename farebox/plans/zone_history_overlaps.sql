-- Consecutive versions of a zone whose validity intervals overlap or leave a gap.
WITH n AS (
  SELECT zone_bk_location_id, version, effective_to_ts,
         lead(version) OVER w AS next_version, lead(effective_from_ts) OVER w AS next_from_ts
  FROM zone_history
  WINDOW w AS (PARTITION BY zone_bk_location_id ORDER BY version, effective_from_ts)
)
SELECT zone_bk_location_id, version, next_version, effective_to_ts, next_from_ts,
       CASE WHEN effective_to_ts IS NULL OR effective_to_ts > next_from_ts THEN 'overlap' ELSE 'gap' END AS issue
FROM n
WHERE next_from_ts IS NOT NULL AND (effective_to_ts IS NULL OR effective_to_ts <> next_from_ts)
