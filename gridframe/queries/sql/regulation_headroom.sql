WITH used AS (
    SELECT case_id, weather_year, ts, resource, sum(if(variable = 'charge', -mw, mw)) AS mw FROM unit_results
    GROUP BY ALL
), members AS (
    SELECT case_id, resource, capacity_mw FROM reserve_members JOIN built_resources USING (case_id, resource)
    WHERE service = 'regulation'
), sums AS (
    SELECT case_id, weather_year, ts, requirement_mw,
           sum(greatest(0, if(a.kind IS NULL, capacity_mw, available_mw)) - coalesce(mw, 0)) AS spare
    FROM regulation_requirement JOIN solved_hours USING (case_id, weather_year, ts)
    LEFT JOIN members USING (case_id)
    LEFT JOIN available_power a USING (case_id, weather_year, ts, resource)
    LEFT JOIN used USING (case_id, weather_year, ts, resource)
    GROUP BY ALL
)
SELECT case_id, weather_year, ts, if(abs(spare) > 1e-6, spare, 0) AS headroom_mw, requirement_mw,
       if(requirement_mw - headroom_mw <= 1e-6, 0, requirement_mw - headroom_mw) AS shortfall_mw
FROM sums
