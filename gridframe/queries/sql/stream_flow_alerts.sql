SELECT DISTINCT f.case_id, weather_year, ts, line_name, attempt, mw,
       greatest(mw - forward_mw, -mw - reverse_mw) AS excess_mw, written_at
FROM finite_feed f JOIN interchange_limits l ON l.case_id = f.case_id AND l.line_name = f.component
WHERE quantity = 'flow' AND excess_mw > 1e-6
