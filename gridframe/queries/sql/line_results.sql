-- The matched flows.
SELECT case_id, weather_year, ts, component AS line_name, mw FROM split_results WHERE variable = 'flow'
