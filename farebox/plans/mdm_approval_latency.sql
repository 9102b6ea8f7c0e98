-- Approvals per approver and UTC month, with hours from creation to approval.
SELECT approved_by, CAST(date_trunc('month', timezone('UTC', approved_at)) AS DATE) AS month, count(*) AS approvals,
       avg(date_diff('microsecond', created_at, approved_at) / 3600000000.0) AS avg_hours,
       max(date_diff('microsecond', created_at, approved_at) / 3600000000.0) AS max_hours
FROM zone_history WHERE approved_at IS NOT NULL GROUP BY ALL
