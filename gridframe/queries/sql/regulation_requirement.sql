WITH listings AS (
    SELECT *, count(*) OVER (PARTITION BY case_id) AS listed FROM reserve_rows
    WHERE sheet = 'zones' AND zone_no IS NOT NULL
), bases AS (
    SELECT l.case_id, weather_year, ts, if(count(cell_value) = max(listed), sum(cell_value), NULL) AS basis_mw
    FROM listings l
    JOIN hourly_series h ON h.case_id = l.case_id AND h.sheet = 'demand' AND h.series = 'Demand_MW_z' || l.zone_no
    GROUP BY ALL
)
SELECT bases.*, basis_mw * reg_fraction AS requirement_mw FROM bases JOIN case_parameters USING (case_id)
