SELECT project, section AS components, section_no, n_issues, start_row, section_title AS title
FROM sections
