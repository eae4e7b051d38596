WITH zones AS (
    SELECT case_id, zone_no, max(shortfall_mw) AS power_need_mw,
           list_reduce(
               list([margin_mw] ORDER BY weather_year, ts),
               lambda state, hour: [greatest(0, state[1] - hour[1]), greatest(state[2], state[1] - hour[1]),
                                    state[3] + if(state[1] - hour[1] > 1e-6, 1, 0)],
               CAST([0, 0, 0] AS DOUBLE[])) AS final
    FROM zonal_supply_margin GROUP BY case_id, zone_no
)
SELECT case_id, zone_no, if(abs(final[2]) > 1e-6, final[2], 0) AS energy_need_mwh, power_need_mw,
       if(abs(final[1]) > 1e-6, final[1], 0) AS end_depletion_mwh, CAST(final[3] AS BIGINT) AS depleted_hours
FROM zones
