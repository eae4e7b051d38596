-- The flow group file of the raw cases.
SELECT case_id, row_idx, max(cell) FILTER (heading = 'Simultaneous Flow Group') AS flow_group,
       max(whole_number) FILTER (heading = 'Line_Number') AS line_no,
       max(cell) FILTER (heading = 'Direction') AS direction, max(number) FILTER (heading = 'limit_MW') AS limit_mw
FROM named_case_cells WHERE file_path = 'system/Simultaneous_Flow_Constraints.csv' GROUP BY ALL
