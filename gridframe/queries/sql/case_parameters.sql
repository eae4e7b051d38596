SELECT c.case_id, v.cell_value AS voll,
       if(isfinite(r.reg_req_percent_demand), r.reg_req_percent_demand, NULL) AS reg_fraction
FROM study_cases c
LEFT JOIN finite_cells v ON v.case_id = c.case_id AND v.sheet = 'demand' AND v.series = 'Voll' AND v.row_idx = 1
LEFT JOIN reserve_rows r ON r.case_id = c.case_id AND r.sheet = 'requirement' AND r.row_idx = 1
