-- The version of each zone valid at 2023-12-31 00:00 UTC.
SELECT zone_bk_location_id, version, sk_zone_id, zone_name, borough, service_zone, approved_at
FROM zone_history
WHERE effective_from_ts <= TIMESTAMPTZ '2023-12-31 00:00:00+00'
  AND (effective_to_ts IS NULL OR TIMESTAMPTZ '2023-12-31 00:00:00+00' < effective_to_ts)
