SELECT case_id, row_idx, revision, max(cell) FILTER (heading = 'Resource') AS resource,
       max(number) FILTER (heading = 'EndCap') AS endcap, max(number) FILTER (heading = 'EndEnergyCap') AS endenergycap
FROM case_file_cells JOIN parsed_case_files USING (case_id, file_path)
WHERE file_path = 'results/capacity.csv' AND (first_of_name OR col_idx = 1) GROUP BY ALL
