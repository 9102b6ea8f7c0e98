-- Live unapproved versions unchanged for more than 30 whole days before 2024-03-01 UTC.
SELECT * FROM (
  SELECT sk_zone_id, zone_bk_location_id, version, zone_name, borough, effective_from_ts, created_by,
         CAST(floor(date_diff('microsecond', effective_from_ts, TIMESTAMPTZ '2024-03-01 00:00:00+00') / 86400000000.0) AS BIGINT) AS days_unchanged
  FROM zone_history WHERE is_current AND approved_at IS NULL
) WHERE days_unchanged > 30
