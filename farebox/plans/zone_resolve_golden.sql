-- Location ids resolved to golden zone names through active mappings and current golden rows.
WITH zones AS (
  SELECT m.location_id, m.golden_zone_id, g.canonical_zone_name AS zone_name, g.borough
  FROM (SELECT location_id, golden_zone_id FROM zone_crosswalk WHERE active_flag) m
  LEFT JOIN (SELECT * FROM zone_golden WHERE current_flag) g ON m.golden_zone_id = g.golden_zone_id
)
SELECT location_id, golden_zone_id, zone_name, borough FROM zones
