-- Locations with several active mappings; golden zones with no or several current rows.
WITH active AS (SELECT * FROM zone_crosswalk WHERE active_flag),
cur AS (SELECT * FROM zone_golden WHERE current_flag)
SELECT 'multiple_active_mappings' AS issue, CAST(location_id AS BIGINT) AS id, count(*) AS rows
FROM active GROUP BY location_id HAVING count(*) > 1
UNION ALL
SELECT 'no_current_golden', golden_zone_id, count(*)
FROM active WHERE golden_zone_id IS NOT NULL AND golden_zone_id NOT IN (SELECT golden_zone_id FROM cur)
GROUP BY golden_zone_id
UNION ALL
SELECT 'multiple_current_golden', golden_zone_id, count(*)
FROM cur GROUP BY golden_zone_id HAVING count(*) > 1
