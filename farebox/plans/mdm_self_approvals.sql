-- Zone versions approved by the person who created them.
SELECT sk_zone_id, zone_bk_location_id, version, created_by, created_at, approved_at, is_current
FROM zone_history WHERE approved_by IS NOT NULL AND approved_by = created_by
