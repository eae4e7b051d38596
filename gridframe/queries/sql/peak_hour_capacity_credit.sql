WITH peaks AS (
    SELECT case_id, weather_year, ts, true AS peak FROM residual_load_duration
    QUALIFY duration_rank <= ceil(count(*) OVER (PARTITION BY case_id) / 20)
)
SELECT case_id, resource, a.kind, count(peak) AS peak_hours, avg(cf) FILTER (peak) AS peak_cf, avg(cf) AS mean_cf,
       avg(cf * capacity_mw) FILTER (peak) AS credit_mw
FROM available_power a JOIN built_resources USING (case_id, resource) LEFT JOIN peaks USING (case_id, weather_year, ts)
WHERE cf IS NOT NULL GROUP BY ALL HAVING count(peak) > 0
