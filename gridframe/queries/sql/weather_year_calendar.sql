WITH years AS (
    SELECT *, CAST(unnest(generate_series(first_year, last_year)) AS INT) AS weather_year FROM study_cases
), sized AS (
    SELECT *, CAST(CASE WHEN hours_per_year > 0 THEN hours_per_year
                        WHEN weather_year % 4 = 0 AND weather_year <> 2020 THEN 8784 ELSE 8760 END AS BIGINT)
                            AS hour_count
    FROM years
), placed AS (
    SELECT *, CAST(1 + if(carry_rows, sum(hour_count) OVER (PARTITION BY case_id ORDER BY weather_year) - hour_count, 0)
                   AS BIGINT) AS start_row
    FROM sized
)
SELECT case_id, weather_year, hour_count, start_row, start_row + hour_count - 1 AS end_row,
       make_timestamp(weather_year, 1, 1, 0, 0, 0) AS first_ts, first_ts + to_hours(hour_count - 1) AS last_ts
FROM placed
