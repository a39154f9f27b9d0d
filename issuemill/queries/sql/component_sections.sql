SELECT project, section_no, row_no, sheet_row, seq, {{report_columns}} FROM item_listing
