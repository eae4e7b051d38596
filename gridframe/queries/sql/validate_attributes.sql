WITH unit_cells AS (
    SELECT case_id, kind, row_idx, attribute, resource AS subject, cell,
           coalesce(list_contains(thermal_header, 'Heat_Rate_MMBTU_per_MWh'), false) AS plain
    FROM (SELECT * FROM built_resources LEFT JOIN study_cases USING (case_id))
    UNPIVOT INCLUDE NULLS (cell FOR attribute IN (
        heat_rate_mmbtu_per_mwh, pwfu_heat_rate_mmbtu_per_mwh_1, pwfu_fuel_usage_zero_load_mmbtu_per_h, min_power,
        ramp_up_percentage, ramp_dn_percentage, start_cost_per_mw, up_time, down_time, var_om_cost_per_mwh,
        var_om_cost_per_mwh_in, eff_up, eff_down, reg_max, rsv_max))
), needed AS (
    SELECT * EXCLUDE (plain) FROM unit_cells
    WHERE CASE WHEN attribute IN ('reg_max', 'rsv_max') THEN kind <> 'must_run'
               WHEN attribute = 'min_power' OR attribute LIKE 'ramp%' THEN kind IN ('thermal', 'hydro')
               WHEN attribute = 'var_om_cost_per_mwh' THEN kind IN ('vre', 'hydro', 'storage')
               WHEN attribute IN ('var_om_cost_per_mwh_in', 'eff_up', 'eff_down') THEN kind = 'storage'
               WHEN attribute = 'heat_rate_mmbtu_per_mwh' THEN kind = 'thermal' AND plain
               WHEN attribute LIKE 'pwfu%' THEN kind = 'thermal' AND NOT plain
               ELSE kind = 'thermal' END
    UNION ALL
    SELECT case_id, 'line', row_idx, unnest(['line_max_flow_mw', 'profile_forward', 'profile_reverse']), line_name,
           unnest([line_max_flow_mw, profile_forward, profile_reverse])
    FROM first_line_rows
    UNION ALL
    SELECT e.case_id, 'expansion', e.row_idx, 'new_trans_capacity', line_name, new_trans_capacity
    FROM expansion_rows e JOIN first_line_rows l ON l.case_id = e.case_id AND l.network_lines = e.line_no
    QUALIFY row_number() OVER (PARTITION BY e.case_id, line_no ORDER BY e.row_idx) = 1
    UNION ALL
    SELECT case_id, 'zone', zone_no, 'zone_name', CAST(zone_no AS VARCHAR), length(zone_name) FROM grid_zones
    UNION ALL
    SELECT case_id, 'interface', row_idx, 'flow_group', flow_group, length(flow_group) FROM flow_group_rows
    UNION ALL
    SELECT case_id, 'interface', row_idx, 'limit_mw', flow_group, limit_mw
    FROM flow_group_rows WHERE flow_group IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id, flow_group ORDER BY row_idx) = 1
)
SELECT * EXCLUDE (cell) FROM needed WHERE isfinite(cell) IS NOT TRUE
