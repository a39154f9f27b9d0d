SELECT project, priority_rank, priority, count(seq) AS n
FROM admitted
JOIN priorities ON true
LEFT JOIN (FROM marked WHERE is_open) USING (project, priority)
GROUP BY ALL
