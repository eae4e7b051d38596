WITH supply AS (
    SELECT case_id, weather_year, ts, zone_no, sum(offer_mw) AS offered FROM accepted_offers WHERE kind <> 'unserved'
    GROUP BY ALL
), marginal AS (
    SELECT case_id, weather_year, ts, zone_no, resource, marginal_cost FROM accepted_offers WHERE mw > 0
    QUALIFY place = max(place) OVER (PARTITION BY case_id, weather_year, ts, zone_no)
)
SELECT case_id, weather_year, ts, zone_no, demand_mw, must_run_mw + coalesce(offered, 0) AS supply_mw,
       if(abs(supply_mw - demand_mw) > 1e-6, supply_mw - demand_mw, 0) AS margin_mw,
       if(margin_mw < 0, -margin_mw, 0) AS shortfall_mw, resource AS marginal_unit, marginal_cost AS price
FROM net_load
LEFT JOIN supply USING (case_id, weather_year, ts, zone_no)
LEFT JOIN marginal USING (case_id, weather_year, ts, zone_no)
