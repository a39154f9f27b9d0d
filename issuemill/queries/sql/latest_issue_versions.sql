SELECT issue_key, seq, project, status, fields.updated AS updated, first_seq, n_rows, n_variants
FROM latest JOIN (
  SELECT issue_key, min(seq) AS first_seq, count(*) AS n_rows,
    count(DISTINCT [fields]) AS n_variants
  FROM issues GROUP BY issue_key) USING (issue_key)
