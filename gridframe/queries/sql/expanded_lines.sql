WITH built AS (
    SELECT * FROM expansion_rows QUALIFY row_number() OVER (PARTITION BY case_id, line_no ORDER BY row_idx) = 1
)
SELECT l.case_id, l.line_name, l.start_zone AS from_zone, l.end_zone AS to_zone,
       a.zone_name AS from_name, b.zone_name AS to_name, l.line_max_flow_mw AS existing_mw,
       if(isfinite(e.new_trans_capacity), e.new_trans_capacity, 0) AS new_mw,
       existing_mw + new_mw AS rating_mw, rating_mw / 100 AS rating_pu
FROM first_line_rows l
LEFT JOIN built e ON e.case_id = l.case_id AND e.line_no = l.network_lines
LEFT JOIN grid_zones a ON a.case_id = l.case_id AND a.zone_no = l.start_zone
LEFT JOIN grid_zones b ON b.case_id = l.case_id AND b.zone_no = l.end_zone
