WITH sums AS (
    SELECT case_id, weather_year, d.kind, count(*) AS pair_count, sum(d.mw) AS screened, sum(r.mw) AS solved,
           sum(abs(d.mw - r.mw)) AS gaps, max(abs(d.mw - r.mw)) AS widest
    FROM merit_order_dispatch d JOIN unit_results r USING (case_id, weather_year, ts, resource)
    GROUP BY ALL
)
SELECT case_id, weather_year, kind, pair_count, if(abs(screened) > 1e-6, screened, 0) AS screening_mwh,
       if(abs(solved) > 1e-6, solved, 0) AS solver_mwh,
       if(abs(screened - solved) > 1e-6, screened - solved, 0) AS bias_mwh,
       if(abs(gaps) > 1e-6, gaps, 0) AS abs_gap_mwh, if(abs(widest) > 1e-6, widest, 0) AS max_gap_mw
FROM sums
