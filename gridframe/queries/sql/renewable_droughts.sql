WITH low AS (
    SELECT case_id, weather_year, ts, sum(available_mw) / sum(capacity_mw) AS factor
    FROM available_power a JOIN built_resources USING (case_id, resource)
    WHERE a.kind = 'vre' AND available_mw IS NOT NULL AND capacity_mw > 0
    GROUP BY ALL HAVING round(factor, 9) < 0.15
)
SELECT case_id, weather_year, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hour_count,
       avg(factor) AS mean_cf, min(factor) AS min_cf
FROM (SELECT *, ts - to_hours(row_number() OVER (PARTITION BY case_id, weather_year ORDER BY ts)) AS stretch FROM low)
GROUP BY case_id, weather_year, stretch HAVING count(*) >= 6
