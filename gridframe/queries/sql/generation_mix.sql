WITH produced AS (
    SELECT r.*, prime_mover, coalesce(capacity_mw, 0) AS capacity_mw
    FROM unit_results r JOIN unit_registry USING (case_id, resource) WHERE variable <> 'charge' AND r.kind <> 'unserved'
), levels AS (
    SELECT *, 'mover' AS grain FROM produced
    UNION ALL SELECT * REPLACE (NULL AS prime_mover), 'kind' FROM produced
    UNION ALL SELECT * REPLACE (NULL AS prime_mover, NULL AS kind), 'total' FROM produced
), sums AS (
    SELECT case_id, weather_year, grain, kind, prime_mover, count(DISTINCT resource) AS unit_count,
           if(abs(sum(mw)) > 1e-6, sum(mw), 0) AS energy_mwh, sum(capacity_mw) AS possible
    FROM levels GROUP BY ALL
)
SELECT s.* EXCLUDE (possible), if(t.energy_mwh > 0, s.energy_mwh / t.energy_mwh, NULL) AS energy_share,
       if(s.possible > 0, s.energy_mwh / s.possible, NULL) AS capacity_factor
FROM sums s JOIN sums t ON t.case_id = s.case_id AND t.weather_year = s.weather_year AND t.grain = 'total'
