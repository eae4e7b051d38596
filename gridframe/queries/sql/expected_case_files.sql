-- The files of a case folder: path, whether it is required, its kind or sheet, and its needed headers.
SELECT file_path, required, part, string_split(headers, ',') AS needed FROM (VALUES
    ('resources/Thermal.csv', true, 'thermal', 'Resource,Zone,Reg_Max,Rsv_Max,Fuel,Min_Power,Ramp_Up_Percentage,'
        || 'Ramp_Dn_Percentage,Start_Cost_per_MW,Up_Time,Down_Time'),
    ('resources/Vre.csv', true, 'vre', 'Resource,Zone,Reg_Max,Rsv_Max,Var_OM_Cost_per_MWh'),
    ('resources/Must_run.csv', false, 'must_run', 'Resource,Zone'),
    ('resources/Hydro.csv', true, 'hydro',
        'Resource,Zone,Reg_Max,Rsv_Max,Var_OM_Cost_per_MWh,Min_Power,Ramp_Up_Percentage,Ramp_Dn_Percentage'),
    ('resources/Storage.csv', true, 'storage',
        'Resource,Zone,Reg_Max,Rsv_Max,Var_OM_Cost_per_MWh,Var_OM_Cost_per_MWh_In,Eff_Up,Eff_Down'),
    ('results/capacity.csv', true, NULL, 'Resource,EndCap,EndEnergyCap'),
    ('results/network_expansion.csv', false, NULL, 'Line,New_Trans_Capacity'),
    ('system/Network.csv', true, NULL,
        'Network_zones,Network_Lines,Start_Zone,End_Zone,Line_Max_Flow_MW,Profile_Forward,Profile_Reverse'),
    ('system/Simultaneous_Flow_Constraints.csv', true, NULL, 'Simultaneous Flow Group,Line_Number,Direction,limit_MW'),
    ('system/Operational_reserves.csv', true, NULL, 'Reg_Req_Percent_Demand'),
    ('oprsv_zones.csv', true, NULL, 'Zone'),
    ('MoverTypesMapping.csv', true, NULL, 'Key,Value'),
    ('FuelMapping.csv', true, NULL, 'Key,Value'),
    ('StorageMapping.csv', true, NULL, 'Key,Value'),
    ('RenewableMapping.csv', true, NULL, 'Key,Value'),
    ('system/Demand_data.csv', true, 'demand', NULL),
    ('system/Fuels_data.csv', true, 'fuels', NULL),
    ('system/Generators_variability.csv', true, 'variability', NULL),
    ('system/Hourly_energy_budget.csv', true, 'budget', NULL)
) files(file_path, required, part, headers)
