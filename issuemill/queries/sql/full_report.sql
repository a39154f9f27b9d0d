SELECT table_no, table_name, project, sheet_row, title, seq, issue_key
FROM listed JOIN contents USING (project, kind)
