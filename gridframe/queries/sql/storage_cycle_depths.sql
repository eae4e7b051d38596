-- The first cycle that closes is taken out of a path, again and again.
WITH RECURSIVE paths AS (
    SELECT case_id, weather_year, resource, energy_mwh, [0] || list(round(round(soc_mwh, 6) * 1e6) ORDER BY ts) AS walk,
           list_filter(walk, lambda x, i: i = 1 OR x <> walk[i - 1]) AS moves
    FROM storage_state JOIN storage_units USING (case_id, resource)
    WHERE soc_mwh IS NOT NULL AND energy_mwh > 0 GROUP BY case_id, weather_year, resource, energy_mwh
), steps AS (
    SELECT case_id, weather_year, resource, energy_mwh, CAST(NULL AS DOUBLE) AS closed,
           list_filter(moves, lambda x, i: i IN (1, len(moves)) OR (x > moves[i - 1]) = (x > moves[i + 1])) AS p
    FROM paths
    UNION ALL
    SELECT case_id, weather_year, resource, energy_mwh, abs(p[k + 1] - p[k]), p[:k - 1] || p[k + 2:]
    FROM (
        SELECT *, list_filter(range(2, len(p) - 1), lambda i:
                   abs(p[i + 1] - p[i]) <= least(abs(p[i] - p[i - 1]), abs(p[i + 2] - p[i + 1])))[1] AS k
        FROM steps
    ) WHERE k IS NOT NULL
), swings AS (
    SELECT *, unnest([closed, closed] || if(is_last, [abs(p[i + 1] - p[i]) FOR i IN range(1, len(p))], [])) / 1e6 AS mwh
    FROM (SELECT *, len(p) = min(len(p)) OVER (PARTITION BY case_id, weather_year, resource) AS is_last FROM steps)
)
SELECT case_id, weather_year, resource,
       CAST(greatest(1, least(11, ceil(10 * (mwh / energy_mwh) - 0.0001))) AS INT) AS depth_band,
       count(*) AS half_cycles, sum(mwh) AS swing_mwh
FROM swings WHERE mwh IS NOT NULL GROUP BY ALL
