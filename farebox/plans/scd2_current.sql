-- The live rows of the governed zone history.
SELECT * FROM zone_history WHERE is_current
