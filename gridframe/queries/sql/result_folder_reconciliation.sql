WITH timed AS (
    SELECT *, ts IS NULL OR ts <> date_trunc('hour', ts) OR coalesce(year(ts) <> weather_year, false) AS bad
    FROM result_folder_load
), judged AS (
    SELECT *, NOT bad AND row_idx = min(row_idx) OVER (PARTITION BY run_id, folder, variable, ts) AS kept FROM timed
), folders AS (
    SELECT run_id, folder, weather_year,
           count(DISTINCT (variable, row_idx)) FILTER (bad) AS bad_time_lines,
           count(DISTINCT (variable, row_idx)) FILTER (NOT bad AND NOT kept) AS repeated_lines,
           count(DISTINCT ts) FILTER (kept) AS hour_count, count(DISTINCT variable) FILTER (kept) AS width,
           count(DISTINCT (variable, row_idx)) FILTER (kept) AS kept_lines,
           count(*) FILTER (kept AND mw IS NULL) AS empty_cells,
           count(*) FILTER (kept AND mw < -1e-6 AND variable <> 'flow') AS negative_cells,
           sum(mw) FILTER (kept AND variable = 'thermal' AND contains(component, 'VoLL')) AS unmet
    FROM judged GROUP BY run_id, folder, weather_year
), whole_hours AS (
    SELECT run_id, folder,
           sum(mw) FILTER (variable IN ('demand', 'charge'))
           - sum(mw) FILTER (variable IN ('thermal', 'renewable', 'discharge')) AS gap
    FROM judged JOIN folders USING (run_id, folder) WHERE kept GROUP BY run_id, folder, ts, width
    HAVING count(DISTINCT variable) = width AND count(mw) = count(*)
       AND bool_or(variable = 'demand') AND bool_or(variable = 'thermal')
), balances AS (
    SELECT run_id, folder, sum(gap) AS implied, count(*) FILTER (gap < -1.000001) AS oversupplied
    FROM whole_hours GROUP BY ALL
)
SELECT run_id, folder, weather_year, bad_time_lines, repeated_lines, hour_count,
       hour_count * width - kept_lines AS missing_lines, empty_cells, negative_cells,
       if(abs(implied) > 1e-6, implied, 0) AS implied_must_run_mwh, coalesce(oversupplied, 0) AS oversupplied_hours,
       if(abs(unmet) > 1e-6, unmet, 0) AS nse_mwh
FROM folders LEFT JOIN balances USING (run_id, folder)
