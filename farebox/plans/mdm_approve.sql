-- The governed history after the logged approvals: the last approval of each named version wins.
WITH cmds AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS copy FROM zone_commands WHERE command = 'APPROVE')
  WHERE copy = 1 AND sk_zone_id IS NOT NULL AND actor IS NOT NULL
),
last AS (
  SELECT sk_zone_id, w.at_ts, w.actor, w.reason
  FROM (SELECT sk_zone_id, arg_max({'at_ts': at_ts, 'actor': actor, 'reason': reason}, seq) AS w
        FROM cmds WHERE sk_zone_id IN (SELECT sk_zone_id FROM zone_history) GROUP BY sk_zone_id)
)
SELECT h.sk_zone_id, h.zone_bk_location_id, h.zone_name, h.borough, h.service_zone, h.version, h.effective_from_ts,
       h.effective_to_ts, h.is_current, h.created_at, h.created_by,
       CASE WHEN l.sk_zone_id IS NOT NULL THEN l.at_ts ELSE h.updated_at END AS updated_at,
       CASE WHEN l.sk_zone_id IS NOT NULL THEN l.actor ELSE h.updated_by END AS updated_by,
       CASE WHEN l.sk_zone_id IS NOT NULL THEN l.at_ts ELSE h.approved_at END AS approved_at,
       CASE WHEN l.sk_zone_id IS NOT NULL THEN l.actor ELSE h.approved_by END AS approved_by,
       CASE WHEN l.sk_zone_id IS NOT NULL THEN l.reason ELSE h.approval_reason END AS approval_reason,
       h.change_reason, h.rollback_of_version
FROM zone_history h LEFT JOIN last l USING (sk_zone_id)
