SELECT project, sheet_row, title,
  CASE WHEN regexp_matches(
      COLUMNS(* EXCLUDE (project, sheet_row, title)), '[\x00-\x08\x0B\x0C\x0E-\x1F]')
    THEN '<ERROR WRITING VALUE>'
    ELSE coalesce(COLUMNS(* EXCLUDE (project, sheet_row, title)), '')
  END
FROM (
  SELECT project, 2 + row_number() OVER (PARTITION BY project ORDER BY seq) AS sheet_row,
    ' ' || project || ' - ' || project_name || ' Count:' || count(*) OVER (PARTITION BY project)
      || ' [01/02/2024 (09:30:00)]' AS title,
    issue_key, issue_type, summary, '' AS sprint, bug_type, '' AS components, priority, status,
    assignee, reporter, fields.created AS date_created, fields.updated AS date_updated, resolution,
    description, environment, severity, '' AS latest_comment
  FROM flat JOIN projects USING (project))
