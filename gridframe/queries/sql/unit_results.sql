-- The matched values of units.
SELECT * RENAME (component AS resource) FROM split_results WHERE kind IS NOT NULL
