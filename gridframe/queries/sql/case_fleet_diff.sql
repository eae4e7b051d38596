WITH scenarios AS (
    SELECT case_id, base_case_id FROM study_cases WHERE base_case_id IN (SELECT case_id FROM study_cases)
), own AS (
    SELECT * FROM scenarios JOIN resource_capacities USING (case_id)
), base AS (
    SELECT s.*, r.* EXCLUDE (case_id) FROM scenarios s JOIN resource_capacities r ON r.case_id = s.base_case_id
)
SELECT case_id, resource, base_case_id,
       CASE WHEN b.kind IS NULL THEN 'added' WHEN o.kind IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       coalesce(o.kind, b.kind) AS kind, b.capacity_mw AS base_mw, o.capacity_mw AS case_mw,
       coalesce(o.capacity_mw, 0) - coalesce(b.capacity_mw, 0) AS delta_mw,
       coalesce(o.energy_mwh, 0) - coalesce(b.energy_mwh, 0) AS delta_mwh
FROM own o FULL JOIN base b USING (case_id, resource, base_case_id)
WHERE o.kind IS DISTINCT FROM b.kind OR o.zone_no IS DISTINCT FROM b.zone_no
   OR o.capacity_mw IS DISTINCT FROM b.capacity_mw OR o.energy_mwh IS DISTINCT FROM b.energy_mwh
