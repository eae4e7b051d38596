WITH hours AS (
    SELECT case_id, weather_year, ts, resource, coalesce(sum(mw) FILTER (variable = 'charge'), 0) AS charge_mw,
           coalesce(sum(mw) FILTER (variable = 'discharge'), 0) AS discharge_mw
    FROM unit_results WHERE kind = 'storage' GROUP BY ALL
), levels AS (
    SELECT *, sum(charge_mw * eff_in - discharge_mw / nullif(eff_out, 0))
              OVER (PARTITION BY case_id, weather_year, resource ORDER BY ts) AS stored
    FROM hours JOIN storage_units USING (case_id, resource)
)
SELECT case_id, weather_year, ts, resource, charge_mw, discharge_mw, if(abs(stored) <= 1e-6, 0, stored) AS soc_mwh,
       coalesce(stored < -1e-6 OR stored - energy_mwh > 1e-6, false) AS out_of_range,
       coalesce(charge_mw - capacity_mw > 1e-6 OR discharge_mw - capacity_mw > 1e-6, false) AS over_power,
       charge_mw > 1e-6 AND discharge_mw > 1e-6 AS simultaneous
FROM levels
