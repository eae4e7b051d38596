SELECT z.case_id, weather_year, ts, zone_no, 'Load_z' || zone_no AS load_name, cell_value AS demand_mw
FROM grid_zones z
JOIN hourly_series h ON h.case_id = z.case_id AND h.sheet = 'demand' AND h.series = 'Demand_MW_z' || z.zone_no
