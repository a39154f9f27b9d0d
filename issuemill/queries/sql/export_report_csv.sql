SELECT project, row_no, {{report_columns}} FROM all_listing
