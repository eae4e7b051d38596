-- The two reserve files of the raw cases.
SELECT case_id, if(file_path = 'oprsv_zones.csv', 'zones', 'requirement') AS sheet, row_idx,
       max(number) FILTER (heading = 'Reg_Req_Percent_Demand') AS reg_req_percent_demand,
       max(whole_number) FILTER (heading = if(file_path = 'oprsv_zones.csv', 'Zone', 'OpRsv_Zone')) AS zone_no
FROM named_case_cells WHERE file_path IN ('oprsv_zones.csv', 'system/Operational_reserves.csv') GROUP BY ALL
