SELECT run_id, folder, f.weather_year, coalesce(sum(nse_mw), 0) AS nse_mwh
FROM parsed_result_files f LEFT JOIN unserved_energy_hourly USING (run_id, folder)
WHERE variable = 'thermal' GROUP BY ALL
