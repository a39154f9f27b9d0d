WITH left_out AS (
  SELECT project, 'status' AS kind, coalesce(status, '') AS label, seq, issue_key
  FROM marked WHERE NOT is_open AND resolution IS NULL
  UNION ALL
  SELECT project, 'priority', coalesce(priority, ''), seq, issue_key
  FROM marked ANTI JOIN priorities USING (priority) WHERE is_open
), lists AS (
  SELECT project, 'status' AS kind, status AS label FROM status_overrides
  UNION
  SELECT project, 'status', unnest(['New Bug', 'Investigate/Fix', 'In Test', 'Failed'])
  FROM issues ANTI JOIN status_overrides USING (project)
  UNION
  SELECT project, 'priority', priority FROM issues, priorities
)
SELECT project, kind, label, count(*) AS n_issues, arg_min(issue_key, seq) AS example_key,
  (SELECT min(l.label) FROM lists l WHERE l.project = o.project AND l.kind = o.kind
    AND lower(trim(l.label, ' ')) = lower(trim(o.label, ' '))) AS near_match
FROM left_out o
GROUP BY project, kind, label
