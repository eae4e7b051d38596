WITH measures AS (
    SELECT c.case_id, c.sheet, c.series, count(*) AS cell_count, count(*) - count(c.cell_value) AS null_count,
           min(c.cell_value) AS min_value, max(c.cell_value) AS max_value, avg(c.cell_value) AS mean_value,
           count(*) FILTER (c.cell_value < 0 OR (
               c.cell_value > 1 AND c.sheet IN ('variability', 'budget') AND c.series <> 'Time_Index')) AS out_of_range,
           max(abs(c.cell_value - p.cell_value)) AS max_step
    FROM finite_cells c
    LEFT JOIN finite_cells p
           ON p.case_id = c.case_id AND p.sheet = c.sheet AND p.series = c.series AND p.row_idx = c.row_idx - 1
    GROUP BY ALL
), stretches AS (
    SELECT case_id, sheet, series, count(*) AS length
    FROM (SELECT *, row_idx - row_number() OVER (PARTITION BY case_id, sheet, series,
        cell_value ORDER BY row_idx) AS lead_in
          FROM finite_cells WHERE cell_value <> 0)
    GROUP BY case_id, sheet, series, cell_value, lead_in
)
SELECT measures.*, coalesce(length, 0) AS longest_stuck
FROM measures
LEFT JOIN (SELECT case_id, sheet, series, max(length) AS length FROM stretches GROUP BY ALL) USING (case_id, sheet,
    series)
