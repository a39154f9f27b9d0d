SELECT project, row_no, seq, title, {{report_columns}} FROM all_listing
