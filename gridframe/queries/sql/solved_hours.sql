-- The hours with any matched value.
SELECT DISTINCT case_id, weather_year, ts FROM split_results WHERE variable <> 'unmatched'
