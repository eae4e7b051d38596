-- The highest revision of each known file.
SELECT * FROM parsed_case_revisions QUALIFY revision = max(revision) OVER (PARTITION BY case_id, file_path)
