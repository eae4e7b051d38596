WITH RECURSIVE usable AS (
    SELECT l.* FROM interchange_limits l
    JOIN grid_zones a ON a.case_id = l.case_id AND a.zone_no = l.from_zone
    JOIN grid_zones b ON b.case_id = l.case_id AND b.zone_no = l.to_zone
    WHERE forward_mw > 0 OR reverse_mw > 0
), links AS (
    SELECT case_id, from_zone AS here, to_zone AS there FROM usable UNION SELECT case_id, to_zone, from_zone FROM usable
), walks AS (
    SELECT case_id, zone_no AS origin, zone_no, 0 AS hops, count(*) OVER (PARTITION BY case_id) AS longest
    FROM grid_zones
    UNION
    SELECT w.case_id, w.origin, l.there, w.hops + 1, w.longest
    FROM walks w JOIN links l ON l.case_id = w.case_id AND l.here = w.zone_no
    WHERE w.hops < w.longest
)
SELECT case_id, zone_no, min(origin) AS island_no, CAST(count(DISTINCT origin) AS INT) AS island_size,
       first(hops ORDER BY origin, hops) AS hops, bool_or(origin = 1) AS has_reference
FROM walks GROUP BY case_id, zone_no
