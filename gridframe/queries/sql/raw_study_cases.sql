-- The raw cases with their calendar settings and what their files say about them.
SELECT c.case_id, first_year, last_year, hours_per_year, carry_rows, e.case_id IS NOT NULL AS has_expansion,
       t.grid[1] AS thermal_header
FROM (SELECT DISTINCT case_id FROM case_files) c
LEFT JOIN study_cases s ON s.case_id = c.case_id
LEFT JOIN parsed_case_files t ON t.case_id = c.case_id AND t.file_path = 'resources/Thermal.csv'
LEFT JOIN parsed_case_files e ON e.case_id = c.case_id AND e.file_path = 'results/network_expansion.csv'
