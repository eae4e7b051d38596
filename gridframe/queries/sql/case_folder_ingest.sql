WITH blanks AS (
    SELECT case_id, file_path, count(*) - count(cell) AS blank FROM case_file_cells GROUP BY ALL
), found AS (
    SELECT case_id, file_path, revision, CAST(coalesce(len(grid[1]), 0) AS INT) AS column_count,
           len(grid[2:]) AS row_count, coalesce(blank, 0) AS null_cells,
           len(list_filter(list_transform(grid, lambda cells: len(cells)), lambda size: size <> column_count))
               AS ragged_rows
    FROM parsed_case_files LEFT JOIN blanks USING (case_id, file_path)
), expected AS (
    SELECT case_id, unnest((SELECT list(file_path) FROM expected_case_files)) AS file_path
    FROM (SELECT DISTINCT case_id FROM case_files)
)
SELECT * FROM expected LEFT JOIN found USING (case_id, file_path)
