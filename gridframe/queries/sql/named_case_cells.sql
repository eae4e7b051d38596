-- The cells of the case files, where of repeated headers only the first keeps its name.
SELECT * REPLACE (if(first_of_name, heading, NULL) AS heading) FROM case_file_cells
