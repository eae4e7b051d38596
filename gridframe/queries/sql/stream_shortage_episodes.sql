WITH marked AS (
    SELECT *, if(lag(ts) OVER (PARTITION BY case_id, weather_year, component ORDER BY ts) >= ts - INTERVAL 1 HOUR,
                 NULL, ts) AS opening
    FROM schedule_upsert WHERE quantity = 'output' AND contains(component, 'VoLL') AND mw > 1e-6
)
SELECT case_id, weather_year, component, start_ts, max(ts) AS end_ts, count(*) AS hour_count,
       sum(mw) AS energy_mwh, max(mw) AS peak_mw
FROM (SELECT *, max(opening) OVER (PARTITION BY case_id, weather_year, component ORDER BY ts) AS start_ts FROM marked)
GROUP BY ALL
