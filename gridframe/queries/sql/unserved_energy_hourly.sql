SELECT run_id, folder, row_idx, weather_year, ts,
       coalesce(sum(mw ORDER BY col_idx) FILTER (col_idx > 1 AND contains(component, 'VoLL')), 0) AS nse_mw,
       CAST(count(*) FILTER (col_idx > 1 AND contains(component, 'VoLL') AND mw > 1e-6) AS INT) AS short_columns
FROM result_file_cells WHERE variable = 'thermal' GROUP BY ALL
