-- History rows that approval and rollback commands point at, found or not.
WITH by_sk AS (SELECT DISTINCT sk_zone_id AS req FROM zone_commands WHERE command = 'APPROVE' AND sk_zone_id IS NOT NULL),
by_key AS (
  SELECT DISTINCT location_id, target_version FROM zone_commands
  WHERE command = 'ROLLBACK' AND location_id IS NOT NULL AND target_version IS NOT NULL
)
SELECT 'sk' AS kind, r.req AS req_sk_zone_id, CAST(NULL AS INTEGER) AS req_location_id, CAST(NULL AS INTEGER) AS req_version,
       h.sk_zone_id IS NOT NULL AS found, h.sk_zone_id, h.zone_bk_location_id, h.version, h.zone_name, h.borough,
       h.service_zone, h.is_current
FROM by_sk r LEFT JOIN zone_history h ON r.req = h.sk_zone_id
UNION ALL
SELECT 'key_version', NULL, r.location_id, r.target_version, h.sk_zone_id IS NOT NULL, h.sk_zone_id, h.zone_bk_location_id,
       h.version, h.zone_name, h.borough, h.service_zone, h.is_current
FROM by_key r LEFT JOIN zone_history h ON r.location_id = h.zone_bk_location_id AND r.target_version = h.version
