-- The versions of zone 1, oldest first.
SELECT sk_zone_id, zone_bk_location_id, version, zone_name, is_current
FROM zone_history WHERE zone_bk_location_id = 1 ORDER BY version
