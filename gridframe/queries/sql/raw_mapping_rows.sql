-- The four lookup files of the raw cases.
SELECT case_id, lower(regexp_extract(file_path, 'Mover|Fuel|Storage|Renewable')) AS sheet, row_idx,
       max(cell) FILTER (heading = 'Key') AS map_key, max(cell) FILTER (heading = 'Value') AS map_value
FROM named_case_cells WHERE file_path LIKE '%Mapping.csv' GROUP BY ALL
