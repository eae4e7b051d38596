WITH rated AS (
    SELECT r.*, if(variable = 'charge', s.charge_cost, u.marginal_cost) AS rate
    FROM unit_results r JOIN unit_registry u USING (case_id, resource)
    LEFT JOIN storage_units s USING (case_id, resource)
), sums AS (
    SELECT case_id, weather_year, zone_no, kind, sum(mw) FILTER (variable <> 'charge') AS given,
           sum(mw) FILTER (variable = 'charge') AS taken, sum(mw * rate) AS paid,
           count(*) - count(rate) AS unpriced_rows
    FROM rated GROUP BY ALL
)
SELECT case_id, weather_year, zone_no, kind, if(abs(given) > 1e-6, given, 0) AS output_mwh,
       if(abs(taken) > 1e-6, taken, 0) AS charge_mwh, if(abs(paid) > 1e-6, paid, 0) AS total_cost, unpriced_rows
FROM sums
