SELECT * FROM finite_feed
QUALIFY row_number() OVER (PARTITION BY case_id, weather_year, ts, component, quantity ORDER BY attempt DESC) = 1
