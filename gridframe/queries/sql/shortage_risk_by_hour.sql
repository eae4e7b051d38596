WITH slots AS (
    SELECT case_id, zone_no, CAST(month(ts) AS INT) AS month_no, CAST(hour(ts) AS INT) AS hour_of_day,
           count(*) AS hour_count, count(*) FILTER (mw > 1e-6) AS short_hours, avg(if(mw > 1e-6, 1, 0)) AS short_share,
           sum(if(mw > 1e-6, mw, 0)) AS nse_mwh
    FROM unit_results WHERE kind = 'unserved' GROUP BY ALL
)
SELECT *, nse_mwh / nullif(sum(nse_mwh) OVER (PARTITION BY case_id), 0) AS share_of_case FROM slots
