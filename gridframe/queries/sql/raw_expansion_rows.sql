-- The network expansion file of the raw cases.
SELECT case_id, row_idx, max(whole_number) FILTER (heading = 'Line') AS line_no,
       max(number) FILTER (heading = 'New_Trans_Capacity') AS new_trans_capacity
FROM named_case_cells WHERE file_path = 'results/network_expansion.csv' GROUP BY ALL
