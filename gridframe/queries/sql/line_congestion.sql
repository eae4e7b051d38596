WITH turns AS (
    SELECT case_id, weather_year, ts, line_name,
           sign(mw) <> lag(sign(mw)) OVER (PARTITION BY case_id, weather_year, line_name ORDER BY ts) AS turned
    FROM line_results WHERE abs(mw) > 1e-6
), sums AS (
    SELECT case_id, weather_year, line_name, count(*) AS hour_count,
           sum(if(mw > 1e-6, mw, 0)) AS forward_mwh, sum(if(mw < -1e-6, -mw, 0)) AS reverse_mwh,
           count(*) FILTER ((mw > 1e-6 AND mw >= forward_mw - 1e-6) OR (mw < -1e-6 AND -mw >= reverse_mw - 1e-6))
               AS congested_hours,
           count(*) FILTER (turned) AS reversals
    FROM line_results JOIN interchange_limits USING (case_id, line_name)
    LEFT JOIN turns USING (case_id, weather_year, ts, line_name)
    GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY case_id, weather_year ORDER BY congested_hours DESC) AS INT) AS congestion_rank
FROM sums
