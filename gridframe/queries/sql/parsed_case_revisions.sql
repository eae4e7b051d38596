-- Every revision of each known file as a list of lines, each a list of cells.
SELECT case_id, file_path, revision, part, needed,
       list_transform(
           list_filter(regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
               lambda line: line <> ''),
           lambda line: list_transform(
               regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
               lambda raw: nullif(
                   if(raw LIKE '"%', replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"')
                                     || regexp_replace(raw, '^"(?:[^"]|"")*"?', ''), raw), ''))) AS grid
FROM (SELECT DISTINCT case_id, file_path, revision, csv_text FROM case_files) JOIN expected_case_files USING (file_path)
