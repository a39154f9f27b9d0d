SELECT update_id, column_name, issue_key, changed_at, lag(new_value) OVER in_order AS old_value,
  new_value
FROM (FROM versions WHERE NOT is_deleted) UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (
  summary, status, issue_type, sprint, bug_type, components, priority, assignee, reporter,
  date_created, date_updated, resolution, description, environment, severity, latest_comment))
WINDOW in_order AS (PARTITION BY issue_key, column_name ORDER BY version_no)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
