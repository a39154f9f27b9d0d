SELECT project, rule_no, count(row_no) AS n_cells, count(DISTINCT row_no) AS n_rows
FROM admitted JOIN cell_rules ON true LEFT JOIN rule_hits USING (project, rule_no)
GROUP BY ALL
