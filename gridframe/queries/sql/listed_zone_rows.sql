-- The first n network rows of each case, n counting the zone markers.
SELECT * FROM network_rows
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY row_idx) <= count(network_zones) OVER (PARTITION BY case_id)
