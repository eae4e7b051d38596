SELECT case_id, CAST(row_idx AS INT) AS zone_no, zone_name, if(row_idx = 1, 'REF', 'PQ') AS bus_type,
       CAST(230 AS DOUBLE) AS base_voltage
FROM listed_zone_rows
