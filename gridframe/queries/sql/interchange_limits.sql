SELECT case_id, line_name, from_zone, to_zone, rating_mw,
       rating_mw * profile_forward AS forward_mw, rating_mw * profile_reverse AS reverse_mw,
       forward_mw / 100 AS forward_pu, reverse_mw / 100 AS reverse_pu
FROM expanded_lines JOIN first_line_rows USING (case_id, line_name)
