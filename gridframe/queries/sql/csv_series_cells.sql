SELECT case_id, part AS sheet, col_idx, row_idx, heading AS series, number AS cell_value FROM case_file_cells WHERE wide
