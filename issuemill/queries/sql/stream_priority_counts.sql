SELECT project, priority_rank, priority, count(issue_key) AS n
FROM admitted
JOIN priorities ON true
LEFT JOIN (FROM last_versions WHERE is_open) USING (project, priority)
GROUP BY ALL
