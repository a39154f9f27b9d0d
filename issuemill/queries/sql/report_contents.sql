SELECT table_no, table_no + 2 AS contents_row, project, kind, table_name, n_rows FROM contents
