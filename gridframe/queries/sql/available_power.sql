WITH factors AS (
    SELECT h.case_id, weather_year, ts, resource, cell_value AS cf
    FROM hourly_series h JOIN built_resources r ON r.case_id = h.case_id AND r.resource = h.series
    WHERE sheet = 'variability' AND kind IN ('vre', 'must_run')
    UNION ALL
    SELECT case_id, weather_year, ts, resource, cf FROM hydro_profile
)
SELECT case_id, weather_year, ts, resource, kind, zone_no, cf, cf * capacity_mw AS available_mw
FROM factors JOIN built_resources USING (case_id, resource)
