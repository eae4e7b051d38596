WITH rooftop AS (
    SELECT case_id, weather_year, ts, zone_no, sum(available_mw) AS mw FROM available_power WHERE kind = 'must_run'
    GROUP BY ALL
)
SELECT case_id, weather_year, ts, zone_no, demand_mw, coalesce(mw, 0) AS must_run_mw,
       if(demand_mw - must_run_mw > 1e-6, demand_mw - must_run_mw, 0) AS net_mw,
       if(must_run_mw - demand_mw > 1e-6, must_run_mw - demand_mw, 0) AS surplus_mw
FROM zonal_loads LEFT JOIN rooftop USING (case_id, weather_year, ts, zone_no)
WHERE demand_mw IS NOT NULL
