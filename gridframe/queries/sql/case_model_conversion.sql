-- Over the raw cases.
WITH findings AS (
    SELECT case_id, finding_count FROM validate_case UNION ALL SELECT case_id, 1 FROM validate_case_files
), verdicts AS (
    SELECT case_id,
           if(count(finding_count) = 0 AND case_id IN (SELECT case_id FROM weather_year_calendar), 'converted',
               'rejected')
               AS status,
           CAST(coalesce(sum(finding_count), 0) AS BIGINT) AS finding_count
    FROM study_cases LEFT JOIN findings USING (case_id) GROUP BY case_id
), figures AS (
    SELECT case_id,
           (SELECT count(*) FROM grid_zones WHERE case_id = v.case_id) AS zone_count,
           (SELECT count(*) FROM expanded_lines WHERE case_id = v.case_id) AS line_count,
           (SELECT count(*) FROM unit_registry WHERE case_id = v.case_id) AS unit_count,
           (SELECT count(DISTINCT flow_group) FROM transmission_interfaces WHERE case_id = v.case_id)
               AS interface_count,
           (SELECT count(*) FROM reserve_members WHERE case_id = v.case_id AND service = 'regulation')
               AS regulation_count,
           (SELECT coalesce(sum(forward_mw), 0) FROM interchange_limits WHERE case_id = v.case_id) AS forward_mw,
           (SELECT avg(marginal_cost) FROM thermal_units WHERE case_id = v.case_id) AS mean_thermal_cost,
           (SELECT coalesce(sum(demand_mw), 0) FROM zonal_loads WHERE case_id = v.case_id) AS demand_mwh,
           (SELECT coalesce(sum(available_mw), 0) FROM available_power WHERE case_id = v.case_id) AS available_mwh,
           (SELECT coalesce(sum(requirement_mw), 0) FROM regulation_requirement WHERE case_id = v.case_id)
               AS requirement_mwh
    FROM verdicts v WHERE status = 'converted'
)
SELECT * FROM verdicts LEFT JOIN figures USING (case_id)
