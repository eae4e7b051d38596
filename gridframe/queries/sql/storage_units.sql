SELECT r.case_id, resource, zone_no, capacity_mw, energy_mwh,
       if(capacity_mw > 0, energy_mwh / capacity_mw, NULL) AS duration_h, CAST(0 AS DOUBLE) AS initial_mwh,
       eff_up AS eff_in, eff_down AS eff_out, var_om_cost_per_mwh_in AS charge_cost,
       var_om_cost_per_mwh AS marginal_cost,
       m.map_value AS prime_mover, t.map_value AS technology
FROM built_resources r
LEFT JOIN code_mappings m ON m.case_id = r.case_id AND m.sheet = 'mover' AND m.map_key = r.resource
LEFT JOIN code_mappings t ON t.case_id = r.case_id AND t.sheet = 'storage' AND t.map_key = r.resource
WHERE kind = 'storage'
