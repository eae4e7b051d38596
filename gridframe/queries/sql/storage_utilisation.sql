WITH shortages AS (
    SELECT case_id, weather_year, ts, zone_no, true AS short FROM unit_results WHERE kind = 'unserved' AND mw > 1e-6
), sums AS (
    SELECT case_id, weather_year, resource, eff_out, energy_mwh, sum(charge_mw) AS taken, sum(discharge_mw) AS given,
           max(soc_mwh) AS peak_soc_mwh, count(short) AS short_hours, sum(discharge_mw) FILTER (short) AS helped,
           count(*) FILTER (short AND soc_mwh <= 0.01 * energy_mwh + 1e-6) AS empty_in_shortage
    FROM storage_state JOIN storage_units USING (case_id, resource)
    LEFT JOIN shortages USING (case_id, weather_year, ts, zone_no)
    GROUP BY ALL
)
SELECT case_id, weather_year, resource, if(abs(taken) > 1e-6, taken, 0) AS charged_mwh,
       if(abs(given) > 1e-6, given, 0) AS discharged_mwh,
       if(eff_out > 0 AND energy_mwh > 0, discharged_mwh / eff_out / energy_mwh, NULL) AS full_cycles,
       peak_soc_mwh, short_hours, if(abs(helped) > 1e-6, helped, 0) AS shortage_discharge_mwh, empty_in_shortage
FROM sums
