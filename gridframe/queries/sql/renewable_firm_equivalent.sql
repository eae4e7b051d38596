-- Shortfalls fall linearly between two successive deficits; find the piece on which they meet the base.
WITH hours AS (
    SELECT case_id, resource, zone_no, offer_mw - margin_mw AS deficit,
           sum(shortfall_mw) OVER (PARTITION BY case_id, resource) AS base_nse_mwh
    FROM merit_order_dispatch JOIN zonal_supply_margin USING (case_id, weather_year, ts, zone_no) WHERE kind = 'vre'
), corners AS (
    SELECT *, count(*) OVER deeper AS hour_count, sum(deficit) OVER deeper AS energy
    FROM hours WINDOW deeper AS (PARTITION BY case_id, resource ORDER BY deficit DESC)
), solved AS (
    SELECT case_id, resource, max(base_nse_mwh) AS base,
           first((energy - base_nse_mwh) / hour_count ORDER BY deficit) AS added
    FROM corners WHERE energy - hour_count * deficit <= base_nse_mwh + 1e-7 GROUP BY ALL
)
SELECT case_id, resource, zone_no, capacity_mw, base AS base_nse_mwh, if(added > 1e-6, added, 0) AS equivalent_mw,
       if(capacity_mw > 0, equivalent_mw / capacity_mw, NULL) AS credit_share
FROM solved JOIN built_resources USING (case_id, resource)
