SELECT project, seq, issue_key, row_number() OVER (PARTITION BY project ORDER BY seq) AS row_no,
  row_no + 4 AS sheet_row
FROM issues
