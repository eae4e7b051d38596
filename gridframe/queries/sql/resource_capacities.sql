SELECT case_id, resource, kind, row_idx, zone_no, zone_name, capacity_mw, energy_mwh
FROM built_resources LEFT JOIN grid_zones USING (case_id, zone_no)
