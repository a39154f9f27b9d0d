WITH tops AS (
  SELECT project, 'by_item' AS kind, start_row AS top_row, section_title AS title FROM sections
  UNION ALL
  SELECT project, kind, 3, table_name || title_middle || n_rows || ' [01/02/2024 (09:30:00)]'
  FROM contents JOIN admitted USING (project)
  WHERE kind <> 'by_item'
), lines AS (
  SELECT project, kind, sheet_row, [{{report_columns}}] AS texts FROM listed
  UNION ALL SELECT project, kind, 1, ['Link to Contents'] FROM contents
  UNION ALL SELECT project, kind, top_row, [title] FROM tops
  UNION ALL SELECT project, kind, top_row + 1, ['ID', 'Summary', 'Status', 'Issue Type', 'Sprint',
    'Type', 'Components', 'Priority', 'Assignee', 'Reporter', 'Date Created', 'Date Updated',
    'Resolution', 'Description', 'Environment', 'Severity', 'Latest Comment'] FROM tops
)
SELECT table_no AS sheet_no, table_name AS sheet_name, sheet_row,
  generate_subscripts(texts, 1)::INTEGER AS sheet_col, unnest(texts) AS cell,
  CASE WHEN sheet_row = 1 THEN '#Info!A1' END AS link
FROM lines JOIN contents USING (project, kind)
UNION ALL
SELECT 0, 'Info', *, CASE WHEN sheet_col = 1 AND sheet_row > 1 THEN '#''' || cell || '''!A1' END
FROM ({{info_cells}})
