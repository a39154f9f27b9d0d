SELECT e.page_id, e.item_index, e.project, e.issue_key, v.update_id, CASE
    WHEN v.version_no IS NULL THEN 'not_stored'
    WHEN v.is_deleted THEN 'deleted'
    WHEN e.status IS DISTINCT FROM v.status OR e.priority IS DISTINCT FROM v.priority
      OR e.components IS DISTINCT FROM v.components THEN 'differs'
    ELSE 'same'
  END AS verdict,
  e.status AS fetched_status, v.status AS stored_status,
  e.priority AS fetched_priority, v.priority AS stored_priority,
  e.components AS fetched_components, v.components AS stored_components
FROM (SELECT page_id, item_index, project, fetched_at, {{flat_columns}} FROM typed_elements) e
LEFT JOIN versions v
  ON v.issue_key = e.issue_key AND coalesce(v.changed_at, '-infinity') <= e.fetched_at
WHERE e.issue_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.page_id, e.item_index ORDER BY v.version_no DESC) = 1
