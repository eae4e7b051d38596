SELECT run_id, count(*) AS folder_count, count(*) FILTER (nse_mwh > 1e-6) AS short_folders, sum(nse_mwh) AS nse_mwh,
       max(nse_mwh) AS max_folder_mwh, max(written_at) AS last_written_at
FROM unserved_energy_report JOIN parsed_result_files USING (run_id, folder) WHERE variable = 'thermal' GROUP BY run_id
