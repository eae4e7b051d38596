WITH demand AS (
    SELECT case_id, weather_year, count(DISTINCT ts) AS hour_count, sum(demand_mw) AS demanded FROM net_load
    GROUP BY ALL
), dispatched AS (
    SELECT case_id, weather_year, sum(mw) FILTER (kind = 'unserved') AS unmet,
           sum(low_mw) FILTER (kind = 'unserved') AS low_unmet, sum(offer_mw - mw) FILTER (kind = 'vre') AS unused
    FROM accepted_offers GROUP BY ALL
)
SELECT case_id, weather_year, hour_count, if(abs(demanded) > 1e-6, demanded, 0) AS demand_mwh,
       if(abs(unmet) > 1e-6, unmet, 0) AS nse_mwh, if(abs(low_unmet) > 1e-6, low_unmet, 0) AS nse_hourly_min_mwh,
       if(abs(unused) > 1e-6, unused, 0) AS curtailed_mwh
FROM demand LEFT JOIN dispatched USING (case_id, weather_year)
