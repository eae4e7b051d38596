SELECT case_id, 'ragged_gap' AS rule_name, kind AS subject FROM listed_resource_rows WHERE resource IS NULL
UNION
SELECT case_id, 'duplicate_name', resource FROM listed_resource_rows WHERE resource IS NOT NULL
GROUP BY case_id, resource HAVING count(*) > 1
UNION
SELECT r.case_id, 'duplicate_name', resource
FROM listed_resource_rows r JOIN grid_zones z ON z.case_id = r.case_id AND r.resource = 'VoLL_' || z.zone_no
UNION
SELECT case_id, 'missing_capacity', resource FROM built_resources
WHERE capacity_mw IS NULL OR (kind = 'storage' AND energy_mwh IS NULL)
UNION
SELECT case_id, 'unknown_zone', resource FROM built_resources ANTI JOIN grid_zones USING (case_id, zone_no)
UNION
SELECT case_id, 'unsupported_must_run', resource FROM renewable_units WHERE NOT supported
UNION
SELECT case_id, 'multi_segment_fuel', 'thermal' FROM built_resources JOIN study_cases USING (case_id)
WHERE kind = 'thermal' AND list_contains(thermal_header, 'PWFU_Heat_Rate_MMBTU_per_MWh_2')
