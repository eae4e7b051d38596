-- Merit-order dispatch with each unit's cost and place, under both readings of the hydro budget.
WITH offers AS (
    SELECT case_id, weather_year, ts, resource, u.zone_no, u.kind, marginal_cost, net_mw,
           greatest(0, if(a.kind IS NULL, capacity_mw, a.available_mw)) AS offer_mw,
           if(h.chosen_sheet IS NULL, offer_mw, greatest(0, h.cf_hourly_min * capacity_mw)) AS low_offer_mw
    FROM net_load
    JOIN unit_registry u USING (case_id, zone_no)
    LEFT JOIN available_power a USING (case_id, weather_year, ts, resource)
    LEFT JOIN hydro_profile h USING (case_id, weather_year, ts, resource)
    WHERE u.kind IN ('thermal', 'hydro', 'vre', 'unserved')
), filled AS (
    SELECT *, row_number() OVER merit AS place,
           least(offer_mw, net_mw - coalesce(sum(offer_mw) OVER merit, 0)) AS taken,
           least(low_offer_mw, net_mw - coalesce(sum(low_offer_mw) OVER merit, 0)) AS low_taken
    FROM offers
    WINDOW merit AS (PARTITION BY case_id, weather_year, ts, zone_no ORDER BY marginal_cost NULLS LAST, resource
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, if(taken > 1e-6, taken, 0) AS mw, if(low_taken > 1e-6, low_taken, 0) AS low_mw FROM filled
