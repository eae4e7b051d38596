WITH revised AS (
    SELECT case_id, file_path, any_value(part) AS part, min(revision) AS old_revision, max(revision) AS new_revision,
           first(grid[1] ORDER BY revision) IS DISTINCT FROM first(grid[1] ORDER BY revision DESC) AS header_changed
    FROM parsed_case_revisions GROUP BY ALL HAVING count(*) > 1
), lines AS (
    SELECT case_id, file_path, revision, row_idx, list_resize(cells, width) AS cells
    FROM (
        SELECT * EXCLUDE (grid), len(grid[1]) AS width, unnest(grid[2:]) AS cells, unnest(range(1, len(grid))) row_idx
        FROM parsed_case_revisions
    )
), fates AS (
    SELECT case_id, file_path, part, row_idx,
           CASE WHEN min(revision) = new_revision THEN 'added' WHEN max(revision) = old_revision THEN 'removed'
                WHEN header_changed OR count(DISTINCT cells) > 1 THEN 'changed' ELSE 'kept' END AS fate
    FROM lines JOIN revised USING (case_id, file_path)
    WHERE revision IN (old_revision, new_revision)
    GROUP BY case_id, file_path, part, row_idx, old_revision, new_revision, header_changed
), stale AS (
    SELECT case_id, file_path, count(DISTINCT weather_year) AS years
    FROM fates JOIN weather_year_calendar USING (case_id)
    WHERE fate <> 'kept' AND (row_idx BETWEEN start_row AND end_row OR part = 'demand' AND row_idx = 1
                              OR coalesce(part, '') NOT IN ('demand', 'variability', 'budget'))
    GROUP BY ALL
)
SELECT case_id, file_path, old_revision, new_revision, header_changed, count(*) FILTER (fate = 'added') AS added_rows,
       count(*) FILTER (fate = 'removed') AS removed_rows, count(*) FILTER (fate = 'changed') AS changed_rows,
       count(*) FILTER (fate = 'kept') AS kept_rows, min(row_idx) FILTER (fate <> 'kept') AS first_touched_row,
       CAST(coalesce(any_value(years), 0) AS INT) AS stale_years
FROM revised LEFT JOIN fates USING (case_id, file_path) LEFT JOIN stale USING (case_id, file_path)
GROUP BY ALL
