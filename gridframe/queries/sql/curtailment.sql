SELECT case_id, weather_year, ts, resource, available_mw, mw AS dispatched_mw,
       if(abs(available_mw - mw) > 1e-6, available_mw - mw, 0) AS curtailed_mw
FROM unit_results JOIN available_power USING (case_id, weather_year, ts, resource)
WHERE variable = 'renewable' AND available_mw IS NOT NULL
