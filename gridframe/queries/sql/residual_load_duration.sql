WITH demand AS (
    SELECT case_id, weather_year, ts, sum(demand_mw) AS demand_mw FROM net_load GROUP BY ALL
), weather AS (
    SELECT case_id, weather_year, ts, sum(available_mw) AS mw FROM available_power WHERE kind <> 'hydro' GROUP BY ALL
), hours AS (
    SELECT demand.*, coalesce(mw, 0) AS renewable_mw, round(demand_mw - renewable_mw, 6) AS residual_mw
    FROM demand LEFT JOIN weather USING (case_id, weather_year, ts)
)
SELECT h.*,
       row_number() OVER (PARTITION BY h.case_id ORDER BY h.residual_mw DESC, h.weather_year, h.ts) AS duration_rank,
       duration_rank / count(*) OVER (PARTITION BY h.case_id) AS exceedance,
       round(h.residual_mw - p.residual_mw, 6) AS ramp_mw
FROM hours h
LEFT JOIN hours p ON p.case_id = h.case_id AND p.weather_year = h.weather_year AND p.ts = h.ts - INTERVAL 1 HOUR
