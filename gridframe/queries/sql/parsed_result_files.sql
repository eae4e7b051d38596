-- Each result file once, as a list of lines, each a list of cells.
SELECT run_id, folder, file_name, variable, written_at,
       try_cast(regexp_extract(folder, '\d{4}') AS INT) AS weather_year,
       NOT ends_with(csv_text, chr(10)) AS cut,
       list_transform(
           list_filter(regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
               lambda line: line <> ''),
           lambda line: list_transform(
               regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
               lambda raw: nullif(
                   if(raw LIKE '"%', replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"')
                                     || regexp_replace(raw, '^"(?:[^"]|"")*"?', ''), raw), ''))) AS grid
FROM (SELECT DISTINCT * FROM result_files) JOIN expected_result_files USING (file_name)
