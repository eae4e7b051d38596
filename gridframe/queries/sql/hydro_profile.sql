WITH pairs AS (
    SELECT r.case_id, v.weather_year, v.ts, r.resource, v.cell_value AS variability, b.cell_value AS budget
    FROM built_resources r
    JOIN hourly_series v ON v.case_id = r.case_id AND v.series = r.resource AND v.sheet = 'variability'
    JOIN hourly_series b ON b.case_id = r.case_id AND b.series = r.resource AND b.sheet = 'budget'
                        AND b.weather_year = v.weather_year AND b.ts = v.ts
    WHERE r.kind = 'hydro'
), choices AS (
    SELECT case_id, weather_year, resource, first(budget < variability ORDER BY ts) AS by_budget
    FROM pairs WHERE budget <> variability GROUP BY ALL
)
SELECT case_id, weather_year, ts, resource, if(by_budget, 'budget', 'variability') AS chosen_sheet,
       if(by_budget, budget, variability) AS cf,
       if(budget IS NULL OR variability IS NULL, NULL, least(budget, variability)) AS cf_hourly_min
FROM pairs LEFT JOIN choices USING (case_id, weather_year, resource)
