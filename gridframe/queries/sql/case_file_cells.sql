-- One row per data line and header column of the case files.
WITH lines AS (
    SELECT case_id, file_path, part, needed IS NULL AS wide, grid[1] AS header,
           unnest(grid[2:]) AS cells, unnest(range(1, len(grid))) AS row_idx
    FROM parsed_case_files
), spread AS (
    SELECT *, CAST(unnest(generate_series(1, len(header))) AS INT) AS col_idx FROM lines
)
SELECT case_id, file_path, part, wide, row_idx, col_idx, header[col_idx] AS heading, cells[col_idx] AS cell,
       list_position(header, heading) = col_idx AS first_of_name,
       if(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(cell AS DOUBLE)),
          try_cast(cell AS DOUBLE), NULL) AS number,
       if(number = floor(number), try_cast(number AS INT), NULL) AS whole_number
FROM spread
