-- Versions created per UTC month and kind, with the zones they touched.
SELECT CAST(date_trunc('month', timezone('UTC', effective_from_ts)) AS DATE) AS month,
       CASE WHEN version = 1 THEN 'create' WHEN rollback_of_version IS NOT NULL THEN 'rollback' ELSE 'change' END AS kind,
       count(*) AS versions, count(DISTINCT zone_bk_location_id) AS zones
FROM zone_history GROUP BY ALL
