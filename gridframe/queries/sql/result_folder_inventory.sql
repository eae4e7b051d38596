WITH measured AS (
    SELECT run_id, folder, file_name, cut, len(grid[2:]) AS line_count, len(grid[1]) AS width,
           len(list_filter(list_transform(grid, lambda cells: len(cells)), lambda size: size <> width)) AS ragged
    FROM parsed_result_files
), expected AS (
    SELECT *, unnest((SELECT list(file_name) FROM expected_result_files)) AS file_name
    FROM (SELECT DISTINCT run_id, folder FROM result_files)
)
SELECT run_id, folder, try_cast(regexp_extract(folder, '\d{4}') AS INT) AS weather_year,
       CAST(count(cut) AS INT) AS file_count,
       coalesce(string_agg(file_name, ',' ORDER BY file_name) FILTER (cut IS NULL), '') AS missing_files,
       min(line_count) AS min_lines, max(line_count) AS max_lines,
       CAST(coalesce(sum(ragged), 0) AS BIGINT) AS ragged_lines,
       CAST(count(*) FILTER (cut) AS INT) AS cut_files,
       file_count = 7 AND min_lines = max_lines AND min_lines > 0 AND ragged_lines = 0 AND cut_files = 0 AS is_complete
FROM expected LEFT JOIN measured USING (run_id, folder, file_name) GROUP BY run_id, folder
