SELECT case_id, series AS fuel, if(bool_and(cell_value IS NOT NULL), avg(cell_value ORDER BY row_idx), NULL) AS price,
       count(*) AS cell_count, count(*) FILTER (cell_value IS NULL) AS null_count
FROM finite_cells WHERE sheet = 'fuels' AND col_idx > 1 AND row_idx > 1 GROUP BY case_id, series
