-- The first n rows of each resource file, n counting the names.
SELECT case_id, kind, row_idx, resource, zone_no, fuel,
       if(isfinite(COLUMNS(* EXCLUDE (case_id, kind, row_idx, resource, zone_no, fuel))),
          COLUMNS(* EXCLUDE (case_id, kind, row_idx, resource, zone_no, fuel)), NULL)
FROM resource_rows WHERE kind IN ('thermal', 'vre', 'must_run', 'hydro', 'storage')
QUALIFY row_number() OVER (PARTITION BY case_id, kind ORDER BY row_idx)
    <= count(resource) OVER (PARTITION BY case_id, kind)
