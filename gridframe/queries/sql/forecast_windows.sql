SELECT case_id, weather_year, zone_no, layout, window_idx, CAST(date_diff('hour', window_start, ts) AS INT) AS step_no,
       window_start, ts, demand_mw
FROM look_ahead_windows JOIN zonal_loads USING (case_id, weather_year)
WHERE ts >= window_start AND ts < window_start + to_hours(horizon)
