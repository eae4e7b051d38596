WITH factors AS (
    SELECT scenario, demand::DOUBLE AS demand, fuel::DOUBLE AS fuel, weather::DOUBLE AS weather,
           water::DOUBLE AS water, plant::DOUBLE AS plant
    FROM (VALUES ('as_planned', 1, 1, 1, 1, 1), ('demand_growth', 1.15, 1, 1, 1, 1), ('dear_fuel', 1, 2, 1, 1, 1),
                 ('dark_and_calm', 1, 1, 0.5, 1, 1), ('dry_year', 1, 1, 1, 0.6, 1),
                 ('early_retirement', 1, 1, 1, 1, 0.8)) listed (scenario, demand, fuel, weather, water, plant)
), varied AS (
    SELECT case_id, weather_year, ts, zone_no, scenario, resource, kind, demand_mw * demand AS demanded,
           if(demanded - must_run_mw * weather > 1e-6, demanded - must_run_mw * weather, 0) AS needed,
           offer_mw * CASE kind WHEN 'thermal' THEN plant WHEN 'hydro' THEN water WHEN 'vre' THEN weather ELSE 1 END
               AS offered,
           marginal_cost * if(kind = 'thermal', fuel, 1) AS cost
    FROM net_load LEFT JOIN accepted_offers USING (case_id, weather_year, ts, zone_no), factors
), served AS (
    SELECT *, least(offered, needed - coalesce(sum(offered) OVER merit, 0)) AS taken FROM varied
    WINDOW merit AS (PARTITION BY case_id, weather_year, ts, zone_no, scenario ORDER BY cost NULLS LAST, resource
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), by_zone AS (
    SELECT case_id, weather_year, scenario, ts, zone_no, max(demanded) AS demanded,
           coalesce(sum(mw) FILTER (kind = 'unserved'), 0) AS unmet,
           coalesce(sum(mw) FILTER (kind = 'thermal'), 0) AS burnt,
           coalesce(sum(offered - mw) FILTER (kind = 'vre'), 0) AS unused,
           coalesce(sum(mw * cost) FILTER (kind <> 'unserved'), 0) AS paid
    FROM (SELECT *, if(taken > 1e-6, taken, 0) AS mw FROM served) GROUP BY ALL
), by_hour AS (
    SELECT case_id, weather_year, scenario, ts, sum(demanded) AS demanded, sum(unmet) AS unmet, sum(burnt) AS burnt,
           sum(unused) AS unused, sum(paid) AS paid
    FROM by_zone GROUP BY ALL
)
SELECT case_id, weather_year, scenario, sum(demanded) AS demand_mwh, sum(unmet) AS nse_mwh, sum(burnt) AS thermal_mwh,
       sum(unused) AS curtailed_mwh, sum(paid) AS variable_cost, count(*) FILTER (unmet > 1e-6) AS short_hours,
       max(unmet) AS peak_nse_mw
FROM by_hour GROUP BY ALL
