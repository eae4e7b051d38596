WITH checked AS (
    SELECT case_id, max(end_row) AS last_row FROM weather_year_calendar SEMI JOIN grid_zones USING (case_id)
    GROUP BY ALL
), needed AS (
    SELECT case_id, 'demand' AS sheet, 'Demand_MW_z' || zone_no AS series FROM grid_zones
    UNION SELECT case_id, 'demand', 'Demand_MW_z' || zone_no FROM reserve_rows
    WHERE sheet = 'zones' AND zone_no IS NOT NULL
    UNION SELECT case_id, 'variability', resource FROM built_resources WHERE kind IN ('vre', 'must_run', 'hydro')
    UNION SELECT case_id, 'budget', resource FROM built_resources WHERE kind = 'hydro'
), counts AS (
    SELECT case_id, sheet, series, last_row, count(row_idx) AS cells,
           count(*) FILTER (row_idx BETWEEN 1 AND last_row) AS inside,
           count(*) FILTER (row_idx BETWEEN 1 AND last_row AND cell_value IS NULL) AS blank
    FROM needed JOIN checked USING (case_id) LEFT JOIN finite_cells USING (case_id, sheet, series) GROUP BY ALL
)
SELECT case_id, 'missing_series' AS rule_name, sheet, series, last_row AS bad_cells FROM counts WHERE cells = 0
UNION ALL
SELECT case_id, 'short_series', sheet, series, last_row - inside FROM counts WHERE cells > 0 AND inside < last_row
UNION ALL
SELECT case_id, if(sheet = 'demand', 'null_demand', 'null_factor'), sheet, series, blank FROM counts WHERE blank > 0
UNION ALL
SELECT case_id, 'missing_parameter', 'demand', 'Voll', 1
FROM case_parameters JOIN checked USING (case_id) WHERE voll IS NULL
UNION ALL
SELECT case_id, 'missing_parameter', 'requirement', 'Reg_Req_Percent_Demand', 1
FROM case_parameters JOIN checked USING (case_id) WHERE reg_fraction IS NULL
