-- One row per data line and header column of the result files, the time column included.
WITH lines AS (
    SELECT run_id, folder, variable, weather_year, grid[1] AS header,
           unnest(grid[2:]) AS cells, unnest(range(1, len(grid))) AS row_idx
    FROM parsed_result_files
), spread AS (
    SELECT *, CAST(unnest(generate_series(1, len(header))) AS INT) AS col_idx,
           CASE WHEN variable = 'demand' THEN make_timestamp(weather_year, 1, 1, 0, 0, 0) + to_hours(row_idx - 1)
                WHEN regexp_full_match(cells[1], '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
                THEN try_cast(cells[1] AS TIMESTAMP) END AS ts
    FROM lines
)
SELECT run_id, folder, variable, row_idx, col_idx, weather_year, ts, header[col_idx] AS component,
       cells[col_idx] AS cell,
       if(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(cell AS DOUBLE)),
          try_cast(cell AS DOUBLE), NULL) AS mw
FROM spread
