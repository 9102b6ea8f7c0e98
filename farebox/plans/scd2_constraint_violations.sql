-- Governed history rows breaking its constraints: required columns, unique keys, one current row per zone.
WITH nn AS (
  SELECT sk_zone_id, unnest([
    CASE WHEN sk_zone_id IS NULL THEN 'sk_zone_id' END,
    CASE WHEN zone_bk_location_id IS NULL THEN 'zone_bk_location_id' END,
    CASE WHEN zone_name IS NULL THEN 'zone_name' END,
    CASE WHEN borough IS NULL THEN 'borough' END,
    CASE WHEN version IS NULL THEN 'version' END,
    CASE WHEN effective_from_ts IS NULL THEN 'effective_from_ts' END,
    CASE WHEN is_current IS NULL THEN 'is_current' END,
    CASE WHEN created_at IS NULL THEN 'created_at' END,
    CASE WHEN created_by IS NULL THEN 'created_by' END,
    CASE WHEN updated_at IS NULL THEN 'updated_at' END,
    CASE WHEN updated_by IS NULL THEN 'updated_by' END]) AS column_name
  FROM zone_history
),
per_key AS (
  SELECT zone_bk_location_id, count(*) AS n, count(*) FILTER (WHERE is_current) AS cur
  FROM zone_history WHERE zone_bk_location_id IS NOT NULL GROUP BY 1
)
SELECT 'not_null' AS constraint_name, column_name, sk_zone_id AS key_value, CAST(1 AS BIGINT) AS rows
FROM nn WHERE column_name IS NOT NULL
UNION ALL
SELECT 'unique_sk', NULL, sk_zone_id, count(*) FROM zone_history WHERE sk_zone_id IS NOT NULL
GROUP BY sk_zone_id HAVING count(*) > 1
UNION ALL
SELECT 'multiple_current', NULL, CAST(zone_bk_location_id AS VARCHAR), cur FROM per_key WHERE cur > 1
UNION ALL
SELECT 'no_current', NULL, CAST(zone_bk_location_id AS VARCHAR), n FROM per_key WHERE cur = 0
