SELECT case_id, 'regulation' AS service, resource, kind, zone_no FROM built_resources
WHERE kind <> 'must_run' AND reg_max > 0
UNION ALL
SELECT case_id, 'reserves', resource, kind, zone_no FROM built_resources WHERE kind <> 'must_run' AND rsv_max > 0
