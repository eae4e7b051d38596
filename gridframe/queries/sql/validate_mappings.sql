WITH lookups AS (
    SELECT case_id, resource, 'mover' AS sheet, resource AS map_key FROM built_resources
    WHERE kind IN ('thermal', 'vre', 'storage')
    UNION ALL SELECT case_id, resource, 'storage', resource FROM built_resources WHERE kind = 'storage'
    UNION ALL SELECT case_id, resource, 'fuel', fuel FROM built_resources WHERE kind = 'thermal'
), answers AS (
    SELECT * FROM lookups LEFT JOIN code_mappings USING (case_id, sheet, map_key)
)
SELECT case_id, resource, 'missing_mapping' AS rule_name, sheet, map_key AS detail FROM answers WHERE map_value IS NULL
UNION ALL
SELECT case_id, resource, 'unknown_code', sheet, map_value FROM answers
WHERE (sheet = 'mover' AND map_value NOT IN ('BA', 'CC', 'CT', 'GT', 'HY', 'IC', 'OT', 'PS', 'PVe', 'ST', 'WS', 'WT'))
   OR (sheet = 'storage' AND map_value NOT IN ('BATTERY', 'LONG_DURATION', 'PUMPED_HYDRO'))
UNION ALL
SELECT case_id, resource, 'missing_fuel_price', 'fuels', fuel
FROM built_resources LEFT JOIN fuel_prices USING (case_id, fuel) WHERE kind = 'thermal' AND price IS NULL
