WITH short AS (
    SELECT run_id, folder, count(*) AS hours, count(DISTINCT CAST(ts AS DATE)) AS days
    FROM unserved_energy_hourly WHERE nse_mw > 1e-6 GROUP BY ALL
)
SELECT run_id, count(*) AS year_count, avg(nse_mwh) AS eue_mwh, avg(coalesce(hours, 0)) AS lolh,
       avg(coalesce(days, 0)) AS lole_days, count(hours) AS short_years,
       first(weather_year ORDER BY round(nse_mwh, 4) DESC, weather_year) AS worst_year,
       max(round(nse_mwh, 4)) AS worst_mwh
FROM unserved_energy_report LEFT JOIN short USING (run_id, folder)
WHERE regexp_full_match(folder, 'results_?\d{4}') GROUP BY run_id
