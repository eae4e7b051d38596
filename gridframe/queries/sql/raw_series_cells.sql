-- The four wide files of the raw cases. Columns that cannot be found by name get one that no header can have.
SELECT case_id, part AS sheet, coalesce(heading, chr(10) || col_idx) AS series, col_idx, row_idx, number AS cell_value
FROM named_case_cells WHERE wide
