-- The remainder falls linearly between two successive shortfalls; find the piece on which it meets the allowance.
WITH zones AS (
    SELECT case_id, zone_no, sum(shortfall_mw) AS nse_mwh, greatest(0, 0.001 * sum(demand_mw)) AS allowed
    FROM zonal_supply_margin GROUP BY ALL
), corners AS (
    SELECT case_id, zone_no, shortfall_mw, count(*) OVER deeper AS hours, sum(shortfall_mw) OVER deeper AS energy
    FROM zonal_supply_margin WINDOW deeper AS (PARTITION BY case_id, zone_no ORDER BY shortfall_mw DESC)
), solved AS (
    SELECT case_id, zone_no, first((energy - allowed) / hours ORDER BY shortfall_mw) AS added
    FROM corners JOIN zones USING (case_id, zone_no) WHERE energy - hours * shortfall_mw <= allowed + 1e-9 GROUP BY ALL
)
SELECT case_id, zone_no, nse_mwh, if(abs(allowed) > 1e-6, allowed, 0) AS allowed_mwh,
       if(added > 1e-6, added, 0) AS firm_mw
FROM zones JOIN solved USING (case_id, zone_no)
