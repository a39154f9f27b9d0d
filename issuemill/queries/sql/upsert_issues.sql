SELECT issue_key, project, update_id, changed_at, fields.summary AS summary,
  fields.status.name AS status, fields.priority.name AS priority,
  fields.assignee.displayName AS assignee, fields.updated AS updated
FROM (FROM issues UNION ALL BY NAME FROM issue_updates)
QUALIFY is_deleted IS NOT true AND row_number() OVER (
  PARTITION BY issue_key ORDER BY changed_at DESC NULLS LAST, update_id DESC, seq DESC) = 1
