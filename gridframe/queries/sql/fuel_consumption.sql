WITH burns AS (
    SELECT case_id, weather_year, fuel, mw, fuel_price, heat_rate * mw + no_load_fuel AS burn,
           start_row + CAST(floor(epoch(ts - first_ts) / 3600) AS BIGINT) + 1 AS price_row
    FROM unit_results JOIN thermal_units USING (case_id, resource) JOIN built_resources USING (case_id, resource)
    LEFT JOIN weather_year_calendar USING (case_id, weather_year)
    WHERE mw > 1e-6 AND burn IS NOT NULL AND fuel IS NOT NULL
)
SELECT b.case_id, weather_year, fuel, count(*) AS running_hours, sum(mw) AS energy_mwh, sum(burn) AS burn_mmbtu,
       sum(burn * fuel_price) AS mean_price_cost,
       if(bool_and(cell_value IS NOT NULL), sum(burn * cell_value), NULL) AS hourly_price_cost
FROM burns b
LEFT JOIN finite_cells c ON c.case_id = b.case_id AND c.sheet = 'fuels' AND c.series = b.fuel
    AND c.row_idx = b.price_row
GROUP BY ALL
