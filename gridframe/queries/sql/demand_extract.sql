WITH widths AS (
    SELECT case_id, max(col_idx) AS width FROM series_cells WHERE sheet = 'demand' GROUP BY case_id
), sizes AS (
    SELECT case_id, count(*) AS zone_count FROM grid_zones GROUP BY case_id
)
SELECT case_id, weather_year, ts, series, CAST(col_idx - (width - zone_count) AS INT) AS slot, h.cell_value AS mw,
       series = 'Demand_MW_z' || slot AS name_matches
FROM hourly_series h
JOIN series_cells USING (case_id, sheet, series, row_idx) JOIN widths USING (case_id) JOIN sizes USING (case_id)
WHERE sheet = 'demand' AND col_idx > width - zone_count
