WITH paths AS (
    SELECT case_id, file_path, required, min(written_at) AS first_at, last(written_at ORDER BY revision) AS revised_at
    FROM case_files LEFT JOIN expected_case_files USING (file_path) GROUP BY ALL
), cases AS (
    SELECT case_id, CAST(count(*) FILTER (required) AS INT) AS required_seen,
           if(required_seen = 17, max(first_at) FILTER (required), NULL) AS ready_at
    FROM paths GROUP BY case_id
)
SELECT case_id, required_seen, ready_at,
       CAST(count(*) FILTER (required IS NOT NULL AND revised_at > ready_at) AS INT) AS late_revisions,
       CASE WHEN ready_at IS NULL THEN 'waiting' WHEN late_revisions > 0 THEN 'revised' ELSE 'ready' END AS status
FROM cases JOIN paths USING (case_id) GROUP BY case_id, required_seen, ready_at
