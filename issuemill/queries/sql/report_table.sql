SELECT project, sheet_row, (generate_subscripts(cells, 1) + 1)::INTEGER AS sheet_col,
  unnest(cells) AS cell
FROM (
  SELECT project, row_no + 6 AS sheet_row, [priority, issue_key, '', summary, ''] AS cells
  FROM open_listing
  UNION ALL
  SELECT project, 6, ['Priority', 'ID', 'Fix Version', 'Summary', 'status'] FROM admitted
  UNION ALL
  SELECT project, 5, ['Review' || title_middle || n_rows || ' [01/02/2024 (09:30:00)]']
  FROM admitted JOIN contents USING (project) WHERE kind = 'open')
