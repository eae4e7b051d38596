-- The windows of each weather year: one over all of it, and a day that starts every twelve hours.
SELECT case_id, weather_year, 'whole' AS layout, 0 AS window_idx, first_ts AS window_start, hour_count AS horizon
FROM weather_year_calendar
UNION ALL
SELECT case_id, weather_year, 'rolling', CAST(shift // 12 AS INT), first_ts + to_hours(shift), 24
FROM (SELECT *, unnest(generate_series(0, hour_count - 24, 12)) AS shift FROM weather_year_calendar)
