SELECT priority_rank, priority,
  count(*) FILTER (project = 'ALPHA') AS alpha,
  count(*) FILTER (project = 'BETA') AS beta,
  count(*) FILTER (project = 'OPS') AS ops,
  count(*) FILTER (project NOT IN ('ALPHA', 'BETA', 'OPS')) AS other_projects
FROM priorities
LEFT JOIN (FROM marked SEMI JOIN admitted USING (project) WHERE is_open) USING (priority)
GROUP BY ALL
