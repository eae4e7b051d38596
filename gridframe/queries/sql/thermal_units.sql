SELECT r.case_id, r.resource, r.zone_no, r.capacity_mw, m.map_value AS prime_mover, f.map_value AS fuel_type,
       p.price AS fuel_price,
       if(list_contains(c.thermal_header, 'Heat_Rate_MMBTU_per_MWh'),
          heat_rate_mmbtu_per_mwh, pwfu_heat_rate_mmbtu_per_mwh_1) AS heat_rate,
       if(list_contains(c.thermal_header, 'Heat_Rate_MMBTU_per_MWh'),
          0, pwfu_fuel_usage_zero_load_mmbtu_per_h) AS no_load_fuel,
       heat_rate * fuel_price AS marginal_cost, start_cost_per_mw * capacity_mw AS startup_cost, min_power AS min_pu,
       ramp_up_percentage / 60 AS ramp_up_pu_min, ramp_dn_percentage / 60 AS ramp_down_pu_min,
       up_time AS up_time_h, down_time AS down_time_h
FROM built_resources r
LEFT JOIN study_cases c ON c.case_id = r.case_id
LEFT JOIN code_mappings m ON m.case_id = r.case_id AND m.sheet = 'mover' AND m.map_key = r.resource
LEFT JOIN code_mappings f ON f.case_id = r.case_id AND f.sheet = 'fuel' AND f.map_key = r.fuel
LEFT JOIN fuel_prices p ON p.case_id = r.case_id AND p.fuel = r.fuel
WHERE r.kind = 'thermal'
