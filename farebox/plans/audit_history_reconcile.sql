-- Expected audit actions without an audit row, audit ids matching no action, and ids exported twice.
WITH expected AS (
  SELECT CAST(zone_bk_location_id AS VARCHAR) AS record_bk,
         CASE WHEN rollback_of_version IS NOT NULL THEN 'ROLLBACK' ELSE 'UPSERT' END AS action, version,
         CASE WHEN version = 1 THEN 'created:1' ELSE 'new:' || CAST(version AS VARCHAR) END AS token
  FROM zone_history
  UNION ALL
  SELECT CAST(zone_bk_location_id AS VARCHAR), 'APPROVE', version, 'sk:' || sk_zone_id
  FROM zone_history WHERE approved_at IS NOT NULL
),
ids AS (
  SELECT audit_id, count(*) AS rows, first(record_bk) AS record_bk, first(action) AS action, first(details) AS details
  FROM version_audit GROUP BY audit_id
),
parsed AS (
  SELECT *, CASE WHEN json_valid(details) AND json_type(details) = 'OBJECT' THEN details END AS j FROM ids
),
audits AS (
  SELECT audit_id, rows, record_bk, action,
         coalesce(TRY_CAST(j ->> 'new_version' AS INTEGER), TRY_CAST(j ->> 'created_version' AS INTEGER),
                  TRY_CAST(j ->> 'approved_version' AS INTEGER)) AS version,
         CASE WHEN action = 'APPROVE' THEN 'sk:' || (j ->> 'sk')
              WHEN action = 'UPSERT' AND TRY_CAST(j ->> 'created_version' AS INTEGER) IS NOT NULL
                   THEN 'created:' || CAST(TRY_CAST(j ->> 'created_version' AS INTEGER) AS VARCHAR)
              ELSE 'new:' || CAST(TRY_CAST(j ->> 'new_version' AS INTEGER) AS VARCHAR) END AS token
  FROM parsed
)
SELECT 'missing_audit' AS issue, e.record_bk, e.action, e.version, CAST(NULL AS VARCHAR) AS audit_id, CAST(1 AS BIGINT) AS rows
FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM audits a WHERE a.record_bk = e.record_bk AND a.action = e.action AND a.token = e.token)
UNION ALL
SELECT 'orphan_audit', a.record_bk, a.action, a.version, a.audit_id, a.rows
FROM audits a
WHERE NOT EXISTS (SELECT 1 FROM expected e WHERE a.record_bk = e.record_bk AND a.action = e.action AND a.token = e.token)
UNION ALL
SELECT 'duplicate_audit', record_bk, action, version, audit_id, rows FROM audits WHERE rows > 1
