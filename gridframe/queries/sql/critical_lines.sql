-- Each line and each zone is removed in turn. Two lines share a block if the loss of no zone parts them.
WITH RECURSIVE usable AS (
    SELECT l.case_id, line_name, from_zone, to_zone, a.island_no, a.island_size FROM interchange_limits l
    JOIN grid_islands a ON a.case_id = l.case_id AND a.zone_no = l.from_zone
    JOIN grid_islands b ON b.case_id = l.case_id AND b.zone_no = l.to_zone
    WHERE from_zone <> to_zone AND (forward_mw > 0 OR reverse_mw > 0)
), links AS (
    SELECT case_id, line_name, unnest([from_zone, to_zone]) AS here, unnest([to_zone, from_zone]) AS there FROM usable
), without_line AS (
    SELECT case_id, line_name, island_no AS zone_no FROM usable
    UNION
    SELECT w.case_id, w.line_name, there
    FROM without_line w JOIN links l ON l.case_id = w.case_id AND here = zone_no AND l.line_name <> w.line_name
), without_zone AS (
    SELECT DISTINCT case_id, zone_no AS lost, here AS origin, here AS reached
    FROM links JOIN grid_zones USING (case_id) WHERE here <> zone_no
    UNION
    SELECT case_id, lost, origin, there FROM without_zone JOIN links USING (case_id)
    WHERE here = reached AND there <> lost AND there > origin
), sides AS (
    SELECT case_id, line_name, list(side ORDER BY lost) AS block
    FROM (
        SELECT case_id, line_name, lost, min(origin) AS side
        FROM links JOIN without_zone USING (case_id) WHERE reached = here GROUP BY ALL
    ) GROUP BY ALL
), cut_off AS (
    SELECT case_id, line_name, zone_no FROM usable JOIN grid_islands USING (case_id, island_no)
    EXCEPT SELECT * FROM without_line
), lacking AS (
    SELECT case_id, line_name, sum(-mw) FILTER (mw < -1e-6) AS mwh
    FROM (
        SELECT case_id, line_name, sum(margin_mw) AS mw
        FROM cut_off JOIN zonal_supply_margin USING (case_id, zone_no) GROUP BY case_id, line_name, weather_year, ts
    ) GROUP BY ALL
)
SELECT case_id, line_name, island_no, zones IS NOT NULL AS is_bridge,
       min(CAST(line_name AS INT)) OVER same_block AS block_no, CAST(count(*) OVER same_block AS INT) AS block_size,
       CAST(coalesce(zones, 0) AS INT) AS cut_zones, coalesce(mwh, 0) AS cut_nse_mwh
FROM usable JOIN sides USING (case_id, line_name) LEFT JOIN lacking USING (case_id, line_name)
LEFT JOIN (SELECT case_id, line_name, count(*) AS zones FROM cut_off GROUP BY ALL) USING (case_id, line_name)
WINDOW same_block AS (PARTITION BY case_id, block)
