-- Live unapproved versions with whole hours waited until 2024-03-01 UTC.
SELECT sk_zone_id, zone_bk_location_id, version, zone_name, borough, service_zone, created_at, created_by,
       CAST(floor(date_diff('microsecond', created_at, TIMESTAMPTZ '2024-03-01 00:00:00+00') / 3600000000.0) AS BIGINT) AS waiting_hours
FROM zone_history WHERE is_current AND approved_at IS NULL
