SELECT kind, project, row_number() OVER (PARTITION BY kind, project ORDER BY sheet_row) AS row_no,
  seq, issue_key
FROM listed
