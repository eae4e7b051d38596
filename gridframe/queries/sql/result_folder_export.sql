WITH sources AS (
    SELECT case_id, weather_year, variable, ts, component AS name, mw FROM split_results
    UNION ALL SELECT case_id, weather_year, 'curtailment', ts, resource, curtailed_mw FROM curtailment
    UNION ALL SELECT case_id, weather_year, 'demand', ts, series, mw FROM demand_extract
), files AS (
    SELECT *, unnest((SELECT list(variable) FROM expected_result_files)) AS variable
    FROM (SELECT DISTINCT case_id, weather_year FROM solved_hours)
)
SELECT case_id, weather_year, file_name, count(DISTINCT ts) AS line_count,
       CAST(count(DISTINCT name) AS INT) AS value_columns, count(mw) AS value_count,
       coalesce(sum(abs(mw)), 0) AS abs_total_mwh
FROM files JOIN expected_result_files USING (variable) LEFT JOIN sources USING (case_id, weather_year, variable)
GROUP BY ALL
