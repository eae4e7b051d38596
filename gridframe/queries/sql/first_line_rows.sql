-- The first listed row of each line number.
SELECT *, CAST(network_lines AS VARCHAR) AS line_name FROM listed_line_rows
WHERE network_lines IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY case_id, network_lines ORDER BY row_idx) = 1
