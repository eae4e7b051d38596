WITH hours AS (
    SELECT * FROM unserved_energy_hourly WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, folder, ts ORDER BY row_idx) = 1
), marked AS (
    SELECT *, if(lag(ts) OVER (PARTITION BY run_id, folder ORDER BY ts) >= ts - INTERVAL 1 HOUR, NULL, ts) AS opening
    FROM hours WHERE nse_mw > 1e-6
)
SELECT run_id, folder, start_ts, weather_year,
       CAST(row_number() OVER (PARTITION BY run_id, folder ORDER BY start_ts) AS INT) AS event_no,
       max(ts) AS end_ts, count(*) AS hour_count, sum(nse_mw) AS energy_mwh, max(nse_mw) AS peak_mw
FROM (SELECT *, max(opening) OVER (PARTITION BY run_id, folder ORDER BY ts) AS start_ts FROM marked)
GROUP BY run_id, folder, start_ts, weather_year
