SELECT case_id, sheet, map_key, last(map_value ORDER BY row_idx) AS map_value, count(*) - 1 AS overridden_rows
FROM mapping_rows WHERE map_key IS NOT NULL GROUP BY case_id, sheet, map_key
