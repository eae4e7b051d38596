-- The first n network rows of each case, n counting the line numbers.
SELECT case_id, row_idx, network_lines, start_zone, end_zone,
       if(isfinite(COLUMNS('_mw$|^profile')), COLUMNS('_mw$|^profile'), NULL)
FROM network_rows
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY row_idx) <= count(network_lines) OVER (PARTITION BY case_id)
