SELECT r.case_id, resource, kind, zone_no, capacity_mw, kind = 'vre' AS curtailable,
       if(kind = 'vre', m.map_value, 'PVe') AS prime_mover,
       if(kind = 'vre', var_om_cost_per_mwh, NULL) AS marginal_cost,
       kind = 'vre' OR contains(resource, 'Customer_PV') AS supported
FROM built_resources r
LEFT JOIN code_mappings m ON m.case_id = r.case_id AND m.sheet = 'mover' AND m.map_key = r.resource
WHERE kind IN ('vre', 'must_run')
