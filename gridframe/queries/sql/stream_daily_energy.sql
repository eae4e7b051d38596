SELECT case_id, weather_year, CAST(ts AS DATE) AS energy_date, component, quantity, count(mw) AS value_count,
       count(*) FILTER (mw IS NULL) AS missing_count, count(*) FILTER (attempt > 1) AS corrected_count,
       if(abs(sum(mw)) > 1e-6, sum(mw), 0) AS energy_mwh, max(mw) AS peak_mw
FROM schedule_upsert GROUP BY ALL
