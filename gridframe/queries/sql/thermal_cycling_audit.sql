WITH hours AS (
    SELECT u.*, r.weather_year, r.ts, r.mw, p.mw AS before_mw, n.mw AS after_mw, r.mw > 1e-6 AS running,
           r.ts - to_hours(row_number() OVER (
               PARTITION BY r.case_id, r.weather_year, r.resource, r.mw > 1e-6 ORDER BY r.ts)) AS spell
    FROM unit_results r
    JOIN thermal_units u ON u.case_id = r.case_id AND u.resource = r.resource
    LEFT JOIN unit_results p ON p.case_id = r.case_id AND p.weather_year = r.weather_year AND p.resource = r.resource
                            AND p.ts = r.ts - INTERVAL 1 HOUR
    LEFT JOIN unit_results n ON n.case_id = r.case_id AND n.weather_year = r.weather_year AND n.resource = r.resource
                            AND n.ts = r.ts + INTERVAL 1 HOUR
), spells AS (
    SELECT case_id, weather_year, resource, running, spell, startup_cost,
           count(*) FILTER (running AND before_mw <= 1e-6) AS starts,
           count(*) FILTER (mw - before_mw - 60 * ramp_up_pu_min * capacity_mw > 1e-6
                         OR before_mw - mw - 60 * ramp_down_pu_min * capacity_mw > 1e-6) AS steep,
           count(*) FILTER (running AND min_pu * capacity_mw - mw > 1e-6) AS low,
           bool_and(before_mw IS NOT NULL AND after_mw IS NOT NULL)
               AND count(*) < max(if(running, up_time_h, down_time_h)) AS too_short
    FROM hours GROUP BY ALL
)
SELECT case_id, weather_year, resource, CAST(sum(starts) AS BIGINT) AS start_count,
       sum(starts * startup_cost) AS start_cost,
       CAST(sum(steep) AS BIGINT) AS ramp_faults, CAST(sum(low) AS BIGINT) AS below_min_hours,
       count(*) FILTER (too_short AND running) AS short_up_spells,
       count(*) FILTER (too_short AND NOT running) AS short_down_spells
FROM spells GROUP BY ALL
