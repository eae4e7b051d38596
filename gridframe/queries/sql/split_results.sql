SELECT s.case_id, weather_year, ts, component, quantity,
       CASE WHEN quantity = 'output' AND u.device_class = 'thermal' THEN 'thermal'
            WHEN quantity = 'output' AND u.kind = 'vre' THEN 'renewable'
            WHEN quantity IN ('charge', 'discharge') AND u.kind = 'storage' THEN quantity
            WHEN quantity = 'flow' AND l.line_name IS NOT NULL THEN 'flow'
            ELSE 'unmatched' END AS variable,
       if(variable IN ('flow', 'unmatched'), NULL, u.kind) AS kind,
       if(variable IN ('flow', 'unmatched'), NULL, u.zone_no) AS zone_no, mw
FROM schedule_upsert s
LEFT JOIN unit_registry u ON u.case_id = s.case_id AND u.resource = s.component
LEFT JOIN first_line_rows l ON l.case_id = s.case_id AND l.line_name = s.component
WHERE mw IS NOT NULL
