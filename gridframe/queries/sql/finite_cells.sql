-- Series cells with NaN and infinity as null.
SELECT * REPLACE (if(isfinite(cell_value), cell_value, NULL) AS cell_value) FROM series_cells
