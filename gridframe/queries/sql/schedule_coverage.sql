WITH due_hours AS (
    SELECT case_id, weather_year, unnest(generate_series(first_ts, last_ts, INTERVAL 1 HOUR)) AS ts,
           (SELECT count(*) FILTER (kind <> 'must_run') + count(*) FILTER (kind = 'storage')
            FROM unit_registry u WHERE u.case_id = c.case_id)
           + (SELECT count(*) FROM first_line_rows l WHERE l.case_id = c.case_id) AS due
    FROM weather_year_calendar c WHERE case_id IN (SELECT case_id FROM grid_zones)
), filled_hours AS (
    SELECT case_id, weather_year, ts, due, count(mw) FILTER (variable <> 'unmatched') AS delivered
    FROM due_hours LEFT JOIN split_results USING (case_id, weather_year, ts) GROUP BY ALL
), planned AS (
    SELECT case_id, weather_year, sum(due) AS due, sum(delivered) AS delivered,
           count(*) FILTER (delivered < due) AS gaps, min(ts) FILTER (delivered < due) AS first_gap_ts
    FROM filled_hours GROUP BY ALL
), present AS (
    SELECT case_id, weather_year, count(mw) AS arrived FROM schedule_upsert GROUP BY ALL
)
SELECT case_id, weather_year,
       CASE WHEN due IS NULL THEN 'unplanned' WHEN delivered = 0 THEN 'unsolved'
            WHEN delivered < due THEN 'partial' ELSE 'complete' END AS status,
       CAST(coalesce(due, 0) AS BIGINT) AS due_values, CAST(coalesce(delivered, 0) AS BIGINT) AS delivered_values,
       due_values - delivered_values AS missing_values, coalesce(arrived, 0) - delivered_values AS stray_values,
       coalesce(gaps, 0) AS gap_hours, first_gap_ts
FROM planned FULL JOIN present USING (case_id, weather_year)
