SELECT case_id, check_name, rule_name, count(*) AS finding_count
FROM (SELECT case_id, 'fleet' AS check_name, rule_name FROM validate_fleet
      UNION ALL SELECT case_id, 'mappings', rule_name FROM validate_mappings
      UNION ALL SELECT case_id, 'network', rule_name FROM validate_network
      UNION ALL SELECT case_id, 'series', rule_name FROM validate_series)
GROUP BY ALL
