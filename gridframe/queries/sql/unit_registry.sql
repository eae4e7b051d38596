WITH fleet AS (
    SELECT *, 'thermal' AS kind FROM thermal_units
    UNION ALL BY NAME SELECT * FROM renewable_units
    UNION ALL BY NAME SELECT *, 'hydro' AS kind FROM hydro_units
    UNION ALL BY NAME SELECT *, 'storage' AS kind FROM storage_units
    UNION ALL BY NAME
    SELECT z.case_id, 'VoLL_' || z.zone_no AS resource, 'unserved' AS kind, z.zone_no, 1000000 AS capacity_mw,
           'CC' AS prime_mover, p.voll AS marginal_cost, 0 AS min_pu, 1000 AS ramp_up_pu_min, 1000 AS ramp_down_pu_min
    FROM grid_zones z
    LEFT JOIN case_parameters p ON p.case_id = z.case_id
    ANTI JOIN built_resources r ON r.case_id = z.case_id AND r.resource = 'VoLL_' || z.zone_no
)
SELECT case_id, resource, kind, if(kind IN ('hydro', 'unserved'), 'thermal', kind) AS device_class, zone_no,
       capacity_mw, prime_mover, marginal_cost, min_pu, ramp_up_pu_min, ramp_down_pu_min
FROM fleet
