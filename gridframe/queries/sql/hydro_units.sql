SELECT case_id, resource, zone_no, capacity_mw, 'CC' AS prime_mover, min_power AS min_pu,
       min_power * capacity_mw AS min_mw, ramp_up_percentage / 60 AS ramp_up_pu_min,
       ramp_dn_percentage / 60 AS ramp_down_pu_min, var_om_cost_per_mwh AS marginal_cost,
       CAST(0 AS DOUBLE) AS startup_cost
FROM built_resources WHERE kind = 'hydro'
