SELECT c.case_id, y.weather_year, y.first_ts + to_hours(c.row_idx - y.start_row) AS ts, sheet, series, row_idx,
       cell_value
FROM finite_cells c
JOIN weather_year_calendar y ON y.case_id = c.case_id AND c.row_idx BETWEEN y.start_row AND y.end_row
WHERE sheet IN ('demand', 'variability', 'budget')
