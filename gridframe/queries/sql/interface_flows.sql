WITH sums AS (
    SELECT case_id, weather_year, ts, flow_group, max_mw, CAST(count(*) AS INT) AS lines_reporting,
           sum(flow_sign * mw) AS net
    FROM line_results JOIN transmission_interfaces USING (case_id, line_name)
    WHERE flow_sign IS NOT NULL AND line_known GROUP BY ALL
)
SELECT case_id, weather_year, ts, flow_group, lines_reporting, if(abs(net) > 1e-6, net, 0) AS mw,
       if(greatest(-mw, mw - max_mw) > 1e-6, greatest(-mw, mw - max_mw), 0) AS excess_mw
FROM sums
