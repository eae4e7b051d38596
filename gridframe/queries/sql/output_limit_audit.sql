SELECT case_id, weather_year, ts, resource, r.kind, mw,
       greatest(0, if(a.kind IS NULL, capacity_mw, available_mw)) AS limit_mw,
       CASE WHEN mw < -1e-6 THEN -mw WHEN mw - limit_mw > 1e-6 THEN mw - limit_mw ELSE 0 END AS excess_mw
FROM unit_results r JOIN unit_registry USING (case_id, resource)
LEFT JOIN available_power a USING (case_id, weather_year, ts, resource)
WHERE variable IN ('thermal', 'renewable')
