SELECT v.update_id, v.issue_key, v.project, v.changed_at, v.assignee,
  CASE WHEN p.is_deleted IS NOT false THEN 'new'
    WHEN NOT p.is_open THEN 'reopened' ELSE 'raised' END
    AS reason
FROM versions v
LEFT JOIN versions p ON p.issue_key = v.issue_key AND p.version_no = v.version_no - 1
WHERE v.update_id IS NOT NULL AND v.is_open AND v.priority = 'P1 V. High'
  AND (p.is_open AND p.priority = 'P1 V. High') IS NOT true
