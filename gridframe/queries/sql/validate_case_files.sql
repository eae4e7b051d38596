WITH needs AS (
    SELECT case_id, file_path, grid[1] AS header,
           unnest(needed || CASE WHEN file_path <> 'resources/Thermal.csv' THEN []
                                 WHEN list_contains(grid[1], 'Heat_Rate_MMBTU_per_MWh') THEN ['Heat_Rate_MMBTU_per_MWh']
                                 ELSE ['PWFU_Heat_Rate_MMBTU_per_MWh_1', 'PWFU_Fuel_Usage_Zero_Load_MMBTU_per_h'] END)
                                     AS heading
    FROM parsed_case_files WHERE len(grid) > 0
)
SELECT case_id, 'missing_file' AS rule_name, file_path, '' AS column_name, CAST(0 AS BIGINT) AS row_idx
FROM case_folder_ingest JOIN expected_case_files USING (file_path) WHERE required AND coalesce(column_count, 0) = 0
UNION
SELECT case_id, 'missing_column', file_path, heading, 0 FROM needs WHERE NOT list_contains(header, heading)
UNION
SELECT case_id, 'bad_number', file_path, heading, row_idx FROM case_file_cells
WHERE wide AND heading IS NOT NULL AND cell IS NOT NULL AND number IS NULL
UNION
SELECT case_id, 'bad_number', file_path, heading, row_idx
FROM case_file_cells JOIN needs USING (case_id, file_path, heading)
WHERE first_of_name AND cell IS NOT NULL
  AND heading NOT IN ('Resource', 'Fuel', 'Network_zones', 'Simultaneous Flow Group', 'Direction', 'Key', 'Value')
  AND if(heading IN ('Zone', 'Line', 'Network_Lines', 'Start_Zone', 'End_Zone', 'Line_Number'), whole_number,
      number) IS NULL
