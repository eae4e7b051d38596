WITH limited AS (
    SELECT *, first_value(limit_mw) OVER (PARTITION BY case_id, flow_group ORDER BY row_idx) AS first_limit
    FROM flow_group_rows
)
SELECT g.case_id, g.flow_group, CAST(g.line_no AS VARCHAR) AS line_name,
       CASE g.direction WHEN 'forward' THEN 1 WHEN 'reverse' THEN -1 END AS flow_sign,
       CAST(0 AS DOUBLE) AS min_mw, if(isfinite(first_limit), first_limit, NULL) AS max_mw,
       l.case_id IS NOT NULL AS line_known
FROM limited g
LEFT JOIN first_line_rows l ON l.case_id = g.case_id AND l.network_lines = g.line_no
WHERE g.flow_group IS NOT NULL AND g.line_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY g.case_id, g.flow_group, g.line_no ORDER BY g.row_idx DESC) = 1
