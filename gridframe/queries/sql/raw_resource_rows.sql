-- The resource files of the raw cases.
SELECT * FROM csv_resource_rows
