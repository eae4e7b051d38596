WITH entries AS (
    SELECT case_id, weather_year, ts, zone_no, variable, if(variable = 'charge', -mw, mw) AS mw FROM unit_results
    UNION ALL
    SELECT case_id, weather_year, ts, to_zone, 'flow', mw
    FROM line_results JOIN expanded_lines USING (case_id, line_name)
    UNION ALL
    SELECT case_id, weather_year, ts, from_zone, 'flow', -mw
    FROM line_results JOIN expanded_lines USING (case_id, line_name)
), sums AS (
    SELECT case_id, weather_year, ts, zone_no, must_run_mw, demand_mw,
           sum(mw) FILTER (variable IN ('thermal', 'renewable')) AS made,
           sum(mw) FILTER (variable IN ('charge', 'discharge')) AS released,
           sum(mw) FILTER (variable = 'flow') AS bought,
           coalesce(sum(mw), 0) + must_run_mw - demand_mw AS rest
    FROM net_load JOIN solved_hours USING (case_id, weather_year, ts)
    LEFT JOIN entries USING (case_id, weather_year, ts, zone_no)
    GROUP BY case_id, weather_year, ts, zone_no, must_run_mw, demand_mw
)
SELECT case_id, weather_year, ts, zone_no, if(abs(made) > 1e-6, made, 0) AS generation_mw,
       if(abs(released) > 1e-6, released, 0) AS storage_mw, if(abs(bought) > 1e-6, bought, 0) AS import_mw,
       must_run_mw, demand_mw, if(abs(rest) > 1e-6, rest, 0) AS residual_mw
FROM sums
