SELECT case_id, part AS kind, row_idx,
       max(cell) FILTER (heading = 'Resource') AS resource,
       max(whole_number) FILTER (heading = 'Zone') AS zone_no,
       max(cell) FILTER (heading = 'Fuel') AS fuel,
       max(number) FILTER (heading = 'Heat_Rate_MMBTU_per_MWh') AS heat_rate_mmbtu_per_mwh,
       max(number) FILTER (heading = 'PWFU_Heat_Rate_MMBTU_per_MWh_1') AS pwfu_heat_rate_mmbtu_per_mwh_1,
       max(number) FILTER (heading = 'PWFU_Fuel_Usage_Zero_Load_MMBTU_per_h') AS pwfu_fuel_usage_zero_load_mmbtu_per_h,
       max(number) FILTER (heading = 'Min_Power') AS min_power,
       max(number) FILTER (heading = 'Ramp_Up_Percentage') AS ramp_up_percentage,
       max(number) FILTER (heading = 'Ramp_Dn_Percentage') AS ramp_dn_percentage,
       max(number) FILTER (heading = 'Start_Cost_per_MW') AS start_cost_per_mw,
       max(number) FILTER (heading = 'Up_Time') AS up_time,
       max(number) FILTER (heading = 'Down_Time') AS down_time,
       max(number) FILTER (heading = 'Var_OM_Cost_per_MWh') AS var_om_cost_per_mwh,
       max(number) FILTER (heading = 'Var_OM_Cost_per_MWh_In') AS var_om_cost_per_mwh_in,
       max(number) FILTER (heading = 'Eff_Up') AS eff_up,
       max(number) FILTER (heading = 'Eff_Down') AS eff_down,
       max(number) FILTER (heading = 'Reg_Max') AS reg_max,
       max(number) FILTER (heading = 'Rsv_Max') AS rsv_max
FROM case_file_cells WHERE file_path LIKE 'resources/%' AND (first_of_name OR col_idx = 1)
GROUP BY case_id, part, row_idx
