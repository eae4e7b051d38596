-- Over the raw cases.
WITH dispatched AS (
    SELECT case_id, weather_year, count(DISTINCT ts) FILTER (kind <> 'vre') AS hours,
           sum(mw) FILTER (kind <> 'vre') AS fired, sum(mw) FILTER (kind = 'vre') AS harvested,
           sum(offer_mw - mw) FILTER (kind = 'vre') AS unused,
           sum(mw) FILTER (kind <> 'vre' AND contains(resource, 'VoLL')) AS unmet
    FROM merit_order_dispatch GROUP BY ALL
), demand AS (
    SELECT case_id, weather_year, sum(mw) AS demanded FROM demand_extract GROUP BY ALL
)
SELECT case_id, weather_year, coalesce(hours, 0) AS hour_count, if(abs(demanded) > 1e-6, demanded, 0) AS demand_mwh,
       if(fired > 1e-6, fired, 0) AS thermal_mwh, if(harvested > 1e-6, harvested, 0) AS renewable_mwh,
       if(unused > 1e-6, unused, 0) AS curtailment_mwh, if(unmet > 1e-6, unmet, 0) AS nse_mwh
FROM case_model_conversion JOIN weather_year_calendar USING (case_id)
LEFT JOIN dispatched USING (case_id, weather_year) LEFT JOIN demand USING (case_id, weather_year)
WHERE status = 'converted'
