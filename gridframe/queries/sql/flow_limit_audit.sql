SELECT case_id, weather_year, ts, line_name, mw,
       if(greatest(mw - forward_mw, -mw - reverse_mw) > 1e-6, greatest(mw - forward_mw, -mw - reverse_mw), 0)
           AS excess_mw,
       coalesce(abs(mw) - rating_mw > 1e-6, false) AS over_rating
FROM line_results JOIN interchange_limits USING (case_id, line_name)
