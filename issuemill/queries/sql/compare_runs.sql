FROM (
  SELECT issue_key, n.project,
    CASE WHEN o.version_no IS NULL AND n.is_open THEN 'new'
      WHEN NOT o.is_open AND n.is_open THEN 'reopened'
      WHEN o.is_open AND NOT n.is_open AND NOT n.is_deleted THEN 'closed'
      WHEN o.is_open AND n.is_deleted THEN 'deleted'
      WHEN o.is_open AND n.is_open AND (o.status IS DISTINCT FROM n.status
        OR o.priority IS DISTINCT FROM n.priority OR o.assignee IS DISTINCT FROM n.assignee)
        THEN 'changed'
    END AS change,
    o.status AS old_status, n.status AS new_status, o.priority AS old_priority,
    n.priority AS new_priority, o.assignee AS old_assignee, n.assignee AS new_assignee
  FROM last_versions n LEFT JOIN (FROM versions WHERE update_id IS NULL) o USING (issue_key))
WHERE change IS NOT NULL
