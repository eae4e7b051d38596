WITH sources AS (
    SELECT case_id, weather_year, ts, kind, resource AS series, cf, available_mw AS mw FROM available_power
    UNION ALL
    SELECT case_id, weather_year, ts, 'requirement', 'regulation', NULL, requirement_mw FROM regulation_requirement
)
SELECT case_id, weather_year, kind, series, layout, window_idx,
       CAST(date_diff('hour', window_start, ts) AS INT) AS step_no, window_start, ts, cf, mw
FROM look_ahead_windows JOIN sources USING (case_id, weather_year)
WHERE ts >= window_start AND ts < window_start + to_hours(horizon)
