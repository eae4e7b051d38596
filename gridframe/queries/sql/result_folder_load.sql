SELECT * EXCLUDE (cell) FROM result_file_cells WHERE col_idx > 1 OR variable = 'demand'
