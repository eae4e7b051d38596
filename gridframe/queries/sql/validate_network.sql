SELECT case_id, 'ragged_gap' AS rule_name, 'zones' AS subject FROM listed_zone_rows WHERE network_zones IS NULL
UNION
SELECT case_id, 'ragged_gap', 'lines' FROM listed_line_rows WHERE network_lines IS NULL
UNION
SELECT case_id, 'duplicate_name', 'zone ' || zone_name FROM listed_zone_rows
GROUP BY case_id, zone_name HAVING count(zone_name) > 1
UNION
SELECT case_id, 'duplicate_name', 'line ' || network_lines FROM listed_line_rows
GROUP BY case_id, network_lines HAVING count(network_lines) > 1
UNION
SELECT case_id, 'unknown_zone', line_name
FROM (SELECT *, unnest([from_zone, to_zone]) AS zone_no FROM expanded_lines)
ANTI JOIN grid_zones USING (case_id, zone_no)
UNION
SELECT l.case_id, 'missing_expansion', line_name
FROM first_line_rows l JOIN study_cases c ON c.case_id = l.case_id AND c.has_expansion
ANTI JOIN expansion_rows e ON e.case_id = l.case_id AND e.line_no = l.network_lines
UNION
SELECT g.case_id, 'unknown_line', CAST(g.row_idx AS VARCHAR)
FROM flow_group_rows g ANTI JOIN first_line_rows l ON l.case_id = g.case_id AND l.network_lines = g.line_no
UNION
SELECT case_id, 'bad_direction', CAST(row_idx AS VARCHAR) FROM flow_group_rows
WHERE direction IS NULL OR direction NOT IN ('forward', 'reverse')
