-- Versions valid at some time in June 2023, open versions counting until 2024-03-01 UTC.
SELECT zone_bk_location_id, version, zone_name, borough, service_zone, effective_from_ts, effective_to_ts,
       is_current, approved_by, approved_at, rollback_of_version, change_reason
FROM zone_history
WHERE effective_from_ts < TIMESTAMPTZ '2023-07-01 00:00:00+00'
  AND coalesce(effective_to_ts, TIMESTAMPTZ '2024-03-01 00:00:00+00') >= TIMESTAMPTZ '2023-06-01 00:00:00+00'
ORDER BY zone_bk_location_id, version
