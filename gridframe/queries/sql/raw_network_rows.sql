-- The network file of the raw cases.
SELECT case_id, row_idx, max(cell) FILTER (col_idx = 1) AS zone_name,
       max(cell) FILTER (heading = 'Network_zones') AS network_zones,
       max(whole_number) FILTER (heading = 'Network_Lines') AS network_lines,
       max(whole_number) FILTER (heading = 'Start_Zone') AS start_zone,
       max(whole_number) FILTER (heading = 'End_Zone') AS end_zone,
       max(number) FILTER (heading = 'Line_Max_Flow_MW') AS line_max_flow_mw,
       max(number) FILTER (heading = 'Profile_Forward') AS profile_forward,
       max(number) FILTER (heading = 'Profile_Reverse') AS profile_reverse
FROM named_case_cells WHERE file_path = 'system/Network.csv' GROUP BY ALL
